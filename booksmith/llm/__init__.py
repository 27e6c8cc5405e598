"""Operators that prepare a text corpus for language-model training, each on Spark DataFrames."""
