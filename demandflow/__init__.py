"""Demand forecasting and inventory planning on Spark.

Every operator takes and returns DataFrames keyed by series columns, so the
same code serves one store or a whole network of stores.
"""

__version__ = "0.1.0"
