"""NumPy helpers that tasks apply to one picture, one batch or one bounded block of rows."""
