"""Session helpers: where jobs write, and a session for local runs.

Jobs never write to a machine-local temporary folder on a cluster.  Every
output goes below one shared root taken from the session:

1. ``carebook.output.dir`` if the user set it, else
2. ``spark.checkpoint.dir`` (the folder the cluster shares for checkpoints).

Only a ``local[...]`` session without either setting gets a fresh folder of its
own, which is what tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "carebook.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


def output_root(spark: SparkSession) -> str:
    """Shared folder below which jobs write tables, checkpoints and reports."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONF} (or {OUTPUT_CONF}) to a folder shared by the cluster."
            )
        root = tempfile.mkdtemp(prefix="carebook-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.conf.set(OUTPUT_CONF, root)
    ensure_checkpoint_dir(spark, root)
    return root


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Any other failure to read is raised, so that an unreadable table never counts as an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared root if unset."""
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect) use the conf
        if not spark.conf.get(CHECKPOINT_CONF, None):
            spark.conf.set(CHECKPOINT_CONF, os.path.join(root or output_root(spark), "checkpoints"))
        return
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root or output_root(spark), "checkpoints"))


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one output of one run."""
    return os.path.join(output_root(spark), name, uuid.uuid4().hex[:12])


def local_session(app: str = "carebook", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: AQE on, UI off, ANSI on."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    output_root(spark)
    return spark
