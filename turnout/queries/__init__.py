"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder, and returns a DataFrame. Queries that publish a table
write it to a new folder under ``spark.checkpoint.dir`` and return the table as read back. Each module has
a companion ``_sql`` module with equivalent plain SQL where possible; the tests compare the two.
"""
