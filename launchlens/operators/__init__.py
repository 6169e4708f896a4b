"""Transformations shared across jobs. They take DataFrames as input and never read tables directly."""
