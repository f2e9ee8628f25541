"""vizframe: Spark DataFrame operators that turn large school records into plot-ready tables.

The library fits trends of one measure against another, compares those
relationships across groups, reduces dense scatters to count grids and maps
variables to colour, size and shape.  Every operator is a function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst plans
the whole job and the work runs on executors.  Drawing is left to whichever
charting tool reads the results.
"""

__version__ = "0.1.0"
