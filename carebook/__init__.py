"""carebook: workforce-pay and medical-billing analytics on Apache Spark.

The package is organised by role:

* ``carebook.functions``  column expressions shared by every job (text, dates,
  numbers, ordering and exact quantiles).
* ``carebook.sources``    readers and writers: typed tables, files, workbooks,
  JDBC and HTTP-style endpoints.
* ``carebook.operators``  DataFrame-to-DataFrame operators: bonus allocation,
  shift classification, claim features, change-data capture, remittances,
  data quality and forecasting.
* ``carebook.plans``      runnable jobs of the form ``job(spark, data_dir)`` that
  read the tables, run operators and write their outputs.
* ``carebook.streaming``  Structured Streaming jobs over the change feed and the
  remittance stream.
"""

__version__ = "0.1.0"
