"""Result tables with replace-by-version semantics.

A table is a folder holding one sub-folder per written version and a commit
log ``_commits`` (one small text file per commit). Writing a new version and
then appending its commit replaces the table for every reader, so a rerun
replaces an earlier run without deleting anything, and a job that dies before
its commit leaves the previous version in force. Readers resolve the latest
committed version through the log.

Tables that are looked up by key are written hash-partitioned and sorted on
that key: all rows of a key land in one file, sorted, so Parquet min/max
statistics let a lookup skip row groups. Hash rather than range partitioning
is deliberate: range partitioning samples its input first, which would run an
expensive upstream (a model fit) twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _commit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The lines of the commit log, or None if nothing was ever committed. A
    log that exists but cannot be read raises: taken for an empty table, it
    would lose the rows of every partition that the next write touches."""
    try:
        return spark.read.text(f"{path.rstrip('/')}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _new_version(spark: SparkSession, path: str) -> str:
    """A name that sorts after all committed ones, whatever any clock says."""
    log = _commit_log(spark, path)
    number = F.regexp_extract("value", r"v([0-9]+)-[0-9a-f]+$", 1).cast("long")
    last = log.select(F.max(number)).first()[0] if log is not None else None
    return f"v{(last or 0) + 1:012d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, sort_keys: list[str] | None = None,
                partitions: int | None = None, spread_keys: int = 1) -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    With ``sort_keys`` the rows are hash-partitioned on the first
    ``spread_keys`` of them and sorted on all (one shuffle), so that reads by
    key prune row groups. Where one value of the first key holds a large share
    of the rows, spread on more keys. Returns the version name.
    """
    spark = df.sparkSession
    version = _new_version(spark, path)
    out = df
    if sort_keys:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartition(n, *sort_keys[:spread_keys]).sortWithinPartitions(*sort_keys)
    out.write.parquet(f"{path.rstrip('/')}/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").text(
        f"{path.rstrip('/')}/{COMMITS}"
    )
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The name of the last committed version, or None for no table."""
    log = _commit_log(spark, path)
    return None if log is None else log.select(F.max("value")).first()[0]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The last committed version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")


# ------------------------------------------------------------ partitioned tables
#
# A partitioned table keeps a separate version history per partition value:
# each write creates a version folder holding the partitions it rewrote and
# appends one commit line ``<partition>\t<version>`` per partition. A reader
# takes, for every partition, the files of its latest committed version. An
# update therefore rewrites only the partitions it touches.


def _partition_values(df: DataFrame, folder: str, part_col: str) -> list[str]:
    """Partition values written under ``folder`` (from the file listing)."""
    prefix = f"{part_col}="
    values = set()
    for f in df.sparkSession.read.parquet(folder).inputFiles():
        for piece in f.split("/"):
            if piece.startswith(prefix):
                values.add(piece[len(prefix):])
    return sorted(values)


def write_partitions(df: DataFrame, path: str, part_col: str) -> str:
    """Write the partitions present in ``df`` as a new version of each and
    commit them together; other partitions keep their current version."""
    spark = df.sparkSession
    version = _new_version(spark, path)
    folder = f"{path.rstrip('/')}/{version}"
    # Each task writes its own file per partition value it holds; no task is
    # made to hold a whole partition.
    df.write.partitionBy(part_col).parquet(folder)
    parts = _partition_values(df, folder, part_col)
    if parts:
        lines = [(f"{p}\t{version}",) for p in parts]
        spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(
            f"{path.rstrip('/')}/{COMMITS}")
    return version


def partition_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """The latest committed version of every partition."""
    log = _commit_log(spark, path)
    if log is None:
        return {}
    parts = log.select(F.split("value", "\t").alias("f")).select(F.col("f")[0].alias("p"), F.col("f")[1].alias("v"))
    return {r["p"]: r["v"] for r in parts.groupBy("p").agg(F.max("v").alias("v")).collect()}


def read_partitions(spark: SparkSession, path: str, part_col: str, schema, parts=None) -> DataFrame:
    """The latest version of every partition (or of ``parts`` only), without
    the partition column. An empty table reads as no rows of ``schema``."""
    versions = partition_versions(spark, path)
    if parts is not None:
        versions = {p: v for p, v in versions.items() if p in set(parts)}
    folders = [f"{path.rstrip('/')}/{v}/{part_col}={p}" for p, v in sorted(versions.items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
