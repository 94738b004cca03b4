"""martforge: a retail sales warehouse on Spark.

Loads raw extracts, merges store and online sales into one denormalized mart
with flattened dimensions, answers sales reports, profiles tables, runs data
tests and exports Parquet for BI tools. Every job is a DataFrame plan, so it
runs the same on a laptop and on a cluster.
"""

__version__ = "0.1.0"
