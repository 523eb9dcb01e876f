"""The wide export holds the same values as the long panel."""

from __future__ import annotations

from panelcast.plans import province
from panelcast.plans.inputs import province_panel_filled


def test_wide_matches_long(spark, sf):
    wide = province.province_panel_wide(spark, sf).toPandas().set_index("ds")
    long = province_panel_filled(spark, sf).toPandas()
    assert len(wide) == long["ds"].nunique()
    back = wide.stack().rename("y").reset_index().rename(columns={"level_1": "state"})
    merged = back.merge(long, on=["ds", "state"], suffixes=("_w", "_l"))
    assert len(merged) == len(long) == len(back)
    assert (merged["y_w"] == merged["y_l"]).all()
    assert wide.columns.size == 40
