"""reelspark: movie-rating analytics and recommendation on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
typed readers and writers (``sources``), reusable column expressions
(``functions``), end-to-end jobs over a folder of tables (``plans``) and
Structured Streaming jobs (``streaming``).  Everything runs as Spark SQL,
MLlib or Structured Streaming; Python code only builds plans.
"""

__version__ = "0.1.0"
