"""Set-based repair and migration of relational tables on Spark.

Tables are immutable DataFrames; every operator returns the next version of a
table, and a snapshot is a plain ``dict`` from table name to DataFrame.
"""

__version__ = "0.1.0"
