"""Dimensional analytics for marketplace sales, built on Spark DataFrames."""

__version__ = "0.1.0"
