"""Jobs: each reads the tables it needs from a table folder and returns one DataFrame.

These bind the generic operators to a concrete dataset layout. The roster is an
uploaded table profiled as a whole; its `row_no` column is the file order and
is not itself analysed.
"""
