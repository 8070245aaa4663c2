"""End-to-end jobs over a folder of the data set's Parquet tables.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs, composes operators and returns a DataFrame (jobs that land tables
also write them).  Several jobs carry a DuckDB query over the same tables,
registered as views under their table names, that states the expected
result independently; the tests compare the two.
"""
