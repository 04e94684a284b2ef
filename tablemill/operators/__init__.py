"""Generic table operators that take DataFrames and column names and return DataFrames, independent of any dataset."""
