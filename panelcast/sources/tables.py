"""Reading the source tables and locating the shared working folder.

Every table is a Parquet file or folder ``<root>/<name>.parquet``. Column
pruning and predicate pushdown reach the scan because callers select and
filter lazily on the returned DataFrame.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The province feed as it arrives from a schema-less CSV: every value column is text.
PROVINCE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cases", T.StringType()),
    ]
)

# County-level reports, one row per report version.
COUNTY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("province", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("geo_code", T.StringType()),
        T.StructField("cases", T.LongType()),
        T.StructField("deaths", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROVINCE_SCHEMA = T.StructType(
    [
        T.StructField("province_code", T.StringType()),
        T.StructField("province_name", T.StringType()),
        T.StructField("population", T.LongType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("typed_name", T.StringType()),
    ]
)

DECLARED = {
    "province_daily": PROVINCE_FEED_SCHEMA,
    "county_reports": COUNTY_REPORT_SCHEMA,
    "provinces": PROVINCE_SCHEMA,
    "series_requests": REQUEST_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table; known tables are read with their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Result tables and lineage cuts live below it, never in a machine-local
    temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder for result tables of this library."""
    return "/".join([shared_dir(spark), "panelcast", *parts])


def input_tag(spark: SparkSession, root: str, *tables: str) -> str:
    """A short name for the present state of some input tables.

    It follows from the path, size and time of their files, so results stored under it are
    found only as long as the input they were computed from is unchanged.
    """
    paths = [table_path(root, name) for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = F.xxhash64("path", "length", F.col("modificationTime").cast("double")).cast("decimal(20, 0)")
    found = files.select(F.sum(state), F.count("*")).first()
    return hashlib.sha1(f"{root.rstrip('/')} {found}".encode()).hexdigest()[:12]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex}")
