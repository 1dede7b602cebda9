"""Tables partitioned by day, in which a merge replaces only the days it touches.

Each merge writes the days it changes under a version of its own and then
records, in one small commit, which version holds each of these days.  Readers
open the recorded files only, so they never see half a merge.  A merge stopped
before its commit leaves the table as it was, and running it again replaces
what it left.

``rows/version=<n>/day=<d>`` holds the rows, ``commits/merge=<n>`` the commits.
Rows without a day have a partition too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Day = dt.date | None

_COMMIT = "day date, version long, filled boolean, mark long"


def _commits(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{path}/commits").select("day", "version", "filled", "mark")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], _COMMIT)
        raise


def day_versions(spark: SparkSession, path: str) -> dict[Day, int]:
    """The version that holds each day with rows; one entry per day."""
    last = _commits(spark, path).where("version >= 0").groupBy("day").agg(F.max(F.struct("version", "filled")).alias("c"))
    return {r.day: r.c.version for r in last.where("c.filled").collect()}


def last_mark(spark: SparkSession, path: str) -> int | None:
    """The greatest mark that a merge has recorded, None if there is none."""
    return _commits(spark, path).agg(F.max("mark")).first()[0]


def read_days(spark: SparkSession, path: str, days: Iterable[Day] | None = None) -> DataFrame | None:
    """The table's rows, those of ``days`` only if given; None if there are none."""
    versions = day_versions(spark, path)
    wanted = versions.keys() if days is None else versions.keys() & set(days)
    folders = [f"{path}/rows/version={versions[d]}/day={d or '__HIVE_DEFAULT_PARTITION__'}" for d in wanted]
    if not folders:
        return None
    rows = spark.read.option("basePath", f"{path}/rows").parquet(*sorted(folders))
    return rows.withColumn("day", F.col("day").cast("date")).drop("version")


def replace_days(spark: SparkSession, path: str, rows: DataFrame, days: Iterable[Day], mark: int | None = None) -> None:
    """Make ``rows``, which have a column ``day``, all there is of ``days``.

    ``mark`` is recorded in the same commit, such as how far an input was read.
    """
    version = (_commits(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    target = f"{path}/rows/version={version}"
    days = set(days)
    if days:
        (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("day").parquet(target))
    filled = set() if not days else {r[0] for r in spark.read.schema(rows.schema).parquet(target).select("day").distinct().collect()}
    if not filled <= days:
        raise ValueError("rows hold a day that is not to be replaced")
    commit = [(d, version, d in filled, mark) for d in days] or [(None, -1, False, mark)]
    (spark.createDataFrame(commit, _COMMIT).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/commits/merge={version if days else f'mark-{mark}'}"))


def distinct_days(rows: DataFrame) -> set[Day]:
    return {r[0] for r in rows.select("day").distinct().collect()}


def replace_rows(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str]) -> None:
    """Put ``rows`` in place of those with the same ``keys``, or add them.

    A key's rows must always have the same ``day``.  Other rows stay as they are.
    """
    days = distinct_days(rows)
    present = read_days(spark, path, days)
    if present is not None:
        rows = present.join(rows.select(*keys), list(keys), "left_anti").unionByName(rows)
    replace_days(spark, path, rows, days)
