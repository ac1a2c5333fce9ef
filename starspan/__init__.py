"""Starspan loads and queries dimensional warehouses with Apache Spark.

Declare a table's keys and tracked columns, and the library handles the merges for slowly changing
dimensions and for a timespan fact table with one row per period that an entity spent in a state.
"""

__version__ = "0.1.0"
