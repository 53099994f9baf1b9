"""Predefined queries. Each takes a SparkSession and a `ShopData` folder and returns a DataFrame.

Queries that write output use a new path under `spark.checkpoint.dir`; to maintain a table across
runs, call the underlying job with your own store. Dates and sizes are keyword arguments. Queries
expressible in SQL have a reference implementation in `sql/<name>.sql`, which tests compare against.
"""
