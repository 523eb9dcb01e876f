"""Streaming jobs: results equal the batch definitions whatever the batch
split, and a stop and restart neither loses nor double-applies a batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelcast.operators import reports
from panelcast.plans import streaming_jobs
from panelcast.sources.tables import read_table
from panelcast.streaming import reports as streams
from tests.compare import assert_same_rows


def test_stream_jobs_match_sql(spark, sf):
    assert_same_rows(streaming_jobs.stream_county_upsert(spark, sf), sf, streaming_jobs.STREAM_COUNTY_UPSERT_SQL)
    assert_same_rows(streaming_jobs.stream_daily_load_counts(spark, sf), sf,
                     streaming_jobs.STREAM_DAILY_LOAD_COUNTS_SQL)


def test_upsert_survives_restart_with_shuffled_files(spark, sf):
    raw = read_table(spark, sf, "county_reports")
    src = tempfile.mkdtemp(prefix="feed-")
    # Split the feed into files in an order unrelated to load order.
    parts = raw.withColumn("_part", F.abs(F.xxhash64("report_id", "loaded_at")) % 6)
    for i in range(6):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
    feed = tempfile.mkdtemp(prefix="landing-")
    for i in range(6):
        for name in os.listdir(os.path.join(src, f"part{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, f"part{i}", name), os.path.join(feed, f"f{i}-{name}"))
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    stream = streams.read_report_stream(spark, feed, "*.parquet", max_files_per_trigger=2)
    q = streams.upsert_current_reports(stream, table, ckpt)
    q.processAllAvailable() if not q.isActive else q.awaitTermination()
    # Restart from the same checkpoint: nothing new, nothing applied twice.
    q2 = streams.upsert_current_reports(streams.read_report_stream(spark, feed, "*.parquet", 2), table, ckpt)
    q2.awaitTermination()
    got = streams.current_report_table(spark, table)
    want = reports.current_reports(raw)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Applying a batch twice (a replay) changes nothing.
    replay = parts.where(F.col("_part") == 0).drop("_part")
    reports.merge_into_table(table, replay)
    again = streams.current_report_table(spark, table)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_merge_rewrites_only_touched_months(spark, sf):
    from panelcast.sources import store

    raw = read_table(spark, sf, "county_reports")
    table = tempfile.mkdtemp(prefix="table-") + "/t"
    reports.create_report_table(table, raw.where(F.col("report_date") < F.lit("2022-01-01").cast("date")))
    before = store.partition_versions(spark, table)
    batch = raw.where(F.col("report_date") >= F.lit("2022-12-01").cast("date"))
    reports.merge_into_table(table, batch)
    after = store.partition_versions(spark, table)
    assert {m: v for m, v in after.items() if m in before} == before
    assert set(after) - set(before) == {"2022-12"}


def test_load_counts_survive_restart_and_replay(spark, sf):
    from panelcast.plans import streaming_jobs
    from tests.compare import duckdb_rows

    raw = read_table(spark, sf, "county_reports")
    feed = tempfile.mkdtemp(prefix="landing-")
    raw.withColumn("_p", F.abs(F.xxhash64("report_id")) % 4).repartition(4, "_p").drop("_p") \
        .write.parquet(os.path.join(feed, "all"))
    table = tempfile.mkdtemp(prefix="table-") + "/v"
    ckpt = tempfile.mkdtemp(prefix="ckpt-") + "/c"
    for _ in range(2):  # the second start resumes from the checkpoint with nothing new
        q = streams.record_report_versions(streams.read_report_stream(spark, os.path.join(feed, "all"), "*.parquet", 1),
                                           table, ckpt)
        q.awaitTermination()
    streams.merge_report_versions(table, raw.limit(500))  # a replayed batch
    got = streams.daily_load_counts(streams.report_version_table(spark, table)).toPandas()
    want = duckdb_rows(sf, streaming_jobs.STREAM_DAILY_LOAD_COUNTS_SQL)
    key = ["province", "load_day"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got[["received", "late", "corrections"]].to_numpy() == want[["received", "late", "corrections"]].to_numpy()).all()
