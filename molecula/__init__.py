"""molecula: single-cell sequencing run processing as Spark DataFrame operators.

Every operator is a function from DataFrames to DataFrames. Nothing is
collected to the driver; joins, groupings and windows are declared with the
DataFrame API so Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
