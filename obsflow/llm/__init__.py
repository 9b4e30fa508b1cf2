"""Operators that prepare text, pages and vectors as training data.

Every operator takes DataFrames and column names, reads only the columns it
names (others may be present, with any name) and returns a DataFrame.
``queries`` applies them to the landed tables.
"""
