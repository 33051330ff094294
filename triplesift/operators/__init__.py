"""Graph, matrix and ranking operators. They take DataFrames and return DataFrames."""
