"""Case log jobs: the research release and the forecast of case hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.operators import casework
from carebook.session import fresh_path
from carebook.sources.tables import read_table


def case_research_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cases without ids, names, dates or notes, each traceable to no fewer than ``k`` patients.

    The release is written, and beside it how many cases were released and withheld.
    """
    root = fresh_path(spark, "case_research_release")
    placed = casework.research_release(read_table(spark, data_dir, "case_log"), read_table(spark, data_dir, "facilities"), k)
    placed.where("place is not null").write.parquet(f"{root}/release")
    released = spark.read.parquet(f"{root}/release")
    read_table(spark, data_dir, "case_log").agg(F.count("*").alias("cases")).select(
        released.select(F.count("*")).scalar().alias("released"), "cases").withColumn(
        "withheld", F.col("cases") - F.col("released")).write.json(f"{root}/counts")
    return released


def case_hours_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 30)) -> DataFrame:
    """Clinical case hours of every facility in the eight weeks before ``as_of``, held out, and the four from it on.

    The held-out error is written beside that of repeating the last week.
    """
    root = fresh_path(spark, "case_hours_forecast")
    casework.case_hours_forecast(read_table(spark, data_dir, "case_log"), as_of).write.parquet(f"{root}/forecast")
    rows = spark.read.parquet(f"{root}/forecast")
    rows.where("split = 'test'").agg(
        F.avg((F.col("actual_hours") - F.col("predicted_hours")) ** 2).alias("squared_error"),
        F.avg((F.col("actual_hours") - F.col("last")) ** 2).alias("squared_error_of_last_week")).write.json(f"{root}/errors")
    return rows.drop("last")
