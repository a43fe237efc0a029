"""End-to-end jobs. Each takes DataFrames and an output directory and returns the tables it wrote."""
