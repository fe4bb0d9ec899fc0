"""Jobs: each reads the tables of a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults.
Jobs that keep a table write it under a fresh folder of the session's work
root (``spark.checkpoint.dir``) and return the table as read back.
"""
