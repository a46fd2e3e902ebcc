"""The named analyses, each a function from typed DataFrames to a DataFrame.

Where plain SQL states what an analysis returns, its module also carries that
SQL (DuckDB dialect over the raw line tables) as a constant named after the
analysis; the tests run both and compare.
"""
