"""Job entry points. Each takes a SparkSession and the input tables, and returns a DataFrame.

`data` is a folder of Parquet tables or a `Tables` instance. Jobs that write output also take `out`,
which defaults to a new folder under `spark.checkpoint.dir`.
"""
