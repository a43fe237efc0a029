"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator documents
otherwise, rows with a null id are dropped, null text is treated as empty, texts are never truncated,
other columns are ignored regardless of their names, and empty input produces an empty result.
"""
