"""DataFrame -> DataFrame operators.  They take plain DataFrames and keyword
parameters and know nothing about where the tables came from."""
