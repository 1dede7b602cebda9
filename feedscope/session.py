"""Session set-up and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def build_session(app_name: str = "feedscope", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for this library.

    All times are UTC, adaptive query execution re-plans joins and coalesces
    shuffle partitions at run time, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; stored times are UTC without a zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a machine-local
    temporary folder, because executors on other hosts could not see it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir on the cluster "
            "or call SparkContext.setCheckpointDir before running this job")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a step's rows to ``path`` in the shared folder and read them back.

    Later steps start from the files, so a lost executor costs no earlier step.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
