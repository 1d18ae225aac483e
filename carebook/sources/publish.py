"""Tables that belong together: written in one go, checked rows apart from bad ones, visible at once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebook.session import read_if_present

_LOG = "run string, folder string, published_at timestamp"


def write_checked(checked: DataFrame, path: str) -> dict[str, str]:
    """Write rows with ``is_valid`` once, and return the folders of ``clean`` and ``quarantine`` rows.

    Both folders exist even where no row goes there.
    """
    spark = checked.sparkSession
    checked.write.mode("overwrite").partitionBy("is_valid").parquet(path)
    folders = {"clean": f"{path}/is_valid=true", "quarantine": f"{path}/is_valid=false"}
    for folder in folders.values():
        rest = checked.drop("is_valid").schema
        if read_if_present(spark, folder, rest) is None:
            spark.createDataFrame([], rest).write.parquet(folder)
    return folders


def published(spark: SparkSession, root: str, run: str | None = None) -> str | None:
    """Folder of the tables that ``run`` published (default: the latest run), or None."""
    log = read_if_present(spark, f"{root}/published", _LOG)
    if log is None:
        return None
    rows = log if run is None else log.where(F.col("run") == run)
    # of one run published twice at the same time, readers keep to the first
    first = rows.groupBy("run").agg(F.min(F.struct("published_at", "folder")).alias("first")).select("first.*")
    latest = first.agg(F.max(F.struct("published_at", "folder")).alias("latest")).first().latest
    return latest.folder if latest else None


def publish(spark: SparkSession, root: str, run: str, build: Callable[[str], None]) -> str:
    """Let ``build`` write the tables of ``run`` below a folder, then make them all visible together.

    Readers find the tables through :func:`published`.  A run that breaks off leaves the tables of the
    run before it visible, and can be repeated; a run that was published is not built again.  Every
    attempt writes to a new folder, so nothing that readers use is ever overwritten.
    """
    folder = published(spark, root, run)
    if folder is None:
        folder = f"{root}/tables/{uuid.uuid4().hex}"
        build(folder)
        spark.range(1).select(F.lit(run).alias("run"), F.lit(folder).alias("folder"), F.current_timestamp().alias("published_at")
                              ).write.mode("append").parquet(f"{root}/published")
    return folder
