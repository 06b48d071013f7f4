"""The fifty analyses, grouped by theme.

Each report is a pure function from DataFrames to a DataFrame, with a
``*_SQL`` constant beside it stating the same result in SQL over the tables.
"""
