"""Retail purchase analytics on Apache Spark.

The package lands daily CSV batches of purchases, cleans and categorises them,
upserts them into a typed fact table, and publishes sales, review-sentiment,
rating and top-k reports as tables, SQL views and CSV datasets.

Layout:

* ``functions``  column expressions shared by every job (categories, dates,
  sentiment, exact rounding).
* ``operators``  DataFrame -> DataFrame transforms.
* ``sources``    reading and writing tables and CSV files.
* ``plans``      runnable jobs of the form ``job(spark, folder)``.
* ``streaming``  Structured Streaming jobs over landed files.
"""

__version__ = "0.1.0"
