"""Operators that prepare training text for language models.

Each module holds one operator, a function from DataFrames to a DataFrame, and
at its end the job that applies it to the landed tables of a folder.
"""
