"""Named jobs: each reads the tables in a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``, where
``tables_dir`` holds the topic copies and stored tables as
``<name>.parquet``.  Jobs that write tables write under a fresh folder in the
session's shared checkpoint folder and return what reading it back gives.
"""
