"""Claim exports that arrive as workbooks, plus the routing rules of the remittance landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.sources.workbook import read_workbooks

# Cleaned workbook headers that differ from the claims column names.
CLAIM_HEADER_ALIASES = {"account": "account_no"}
WORKBOOK_CLAIM_COLUMNS = [
    "claim_id", "account_no", "date_of_service", "date_paid_in_full", "charge",
    "primary_insurance_carrier_name", "location_of_service_name",
]
# Landing-file routing rules: file-name prefix -> target table.
REMIT_ROUTES = (("sftp_", "remits_sftp"), ("api_", "remits_api"))


def read_claim_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Claims from every workbook of ``folder`` with export headers mapped to column names."""
    rows = read_workbooks(spark, folder, WORKBOOK_CLAIM_COLUMNS, CLAIM_HEADER_ALIASES)
    return rows.select(F.col("claim_id").try_cast("bigint").alias("claim_id"), *WORKBOOK_CLAIM_COLUMNS[1:])


def route_config(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(REMIT_ROUTES), "prefix string, target string")
