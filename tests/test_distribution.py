"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators import features, feed, panel, reports
from panelcast.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_reports_ignore_partitioning_and_order(spark, sf):
    raw = read_table(spark, sf, "county_reports")
    shuffled = raw.repartition(11, F.rand(seed=5)).sortWithinPartitions(F.rand(seed=9))
    _same(reports.current_reports(raw), reports.current_reports(shuffled))
    one = raw.coalesce(1)
    _same(reports.current_reports(raw), reports.current_reports(one))


def test_panel_and_windows_ignore_partitioning(spark, sf):
    classified = feed.classify_feed(read_table(spark, sf, "province_daily"), read_table(spark, sf, "provinces"))
    shuffled = classified.repartition(13, F.rand(seed=3))
    p1 = panel.densify_zero_fill(feed.panel_mean(classified), ["state"])
    p2 = panel.densify_zero_fill(feed.panel_mean(shuffled), ["state"])
    _same(p1, p2)
    _same(features.tail_window(p1, ["state"], 30), features.tail_window(p2.repartition(3), ["state"], 30))
