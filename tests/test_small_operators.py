"""Small operators on hand-made rows: sorting, checks, parsing, labels,
captions, window arrays and CSV readers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.functions import arrays, labels, parsing
from panelcast.operators import panel
from panelcast.sources.csv import scan_csv_long, scan_csv_wide


def test_sort_panel_orders_keys_then_dates_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", dt.date(2021, 1, 2)), ("a", dt.date(2021, 1, 3)), (None, dt.date(2021, 1, 1)),
         ("a", dt.date(2021, 1, 1)), ("a", None)], "k string, ds date")
    got = [tuple(r) for r in panel.sort_panel(df, ["k"]).collect()]
    assert got == [("a", dt.date(2021, 1, 1)), ("a", dt.date(2021, 1, 3)), ("a", None),
                   ("b", dt.date(2021, 1, 2)), (None, dt.date(2021, 1, 1))]


def test_drop_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert panel.drop_columns(df, ["b"]).columns == ["a"]
    with pytest.raises(ValueError):
        panel.drop_columns(df, ["c"])


def test_check_min_samples(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None)], "k string, y double")
    got = {r["k"]: (r["n_usable"], r["status"]) for r in panel.check_min_samples(df, ["k"]).collect()}
    assert got == {"a": (1, "ok"), "b": (0, "empty")}
    with pytest.raises(Exception):
        panel.check_min_samples(df, ["k"], strict=True).collect()


def test_parsing_rules(spark):
    df = spark.createDataFrame([("2021-02-28", "12"), ("2021-02-30", "1.5"), (" 2021-03-01", "NaN"),
                                ("31-12-2021", "<5"), (None, "")], "d string, v string")
    got = df.select(parsing.strict_iso_date("d").alias("ds"), parsing.plain_number("v").alias("x")).collect()
    assert [r["ds"] for r in got] == [dt.date(2021, 2, 28), None, None, None, None]
    assert [r["x"] for r in got] == [12.0, 1.5, None, None, None]
    lenient = parsing.parse_dates(df, "d", "yyyy-MM-dd", strict=False).collect()
    assert lenient[0]["d"] == dt.date(2021, 2, 28) and lenient[1]["d"] is None
    coerced = parsing.coerce_numeric(df, "v").collect()
    assert [r["v"] for r in coerced][:3] == [12.0, 1.5, None]


def test_labels_and_captions(spark):
    df = spark.createDataFrame([("Norvale", 1.234), ("Elstow", -0.005), ("Hollin", None)], "s string, v double")
    out = df.select(labels.series_label("s", "fit").alias("fit"), labels.series_label("s", "actual").alias("a"),
                    labels.format_metric("Slope Difference", "v").alias("c"),
                    labels.format_metric("MSE", "v", None).alias("m")).collect()
    assert out[0]["fit"] == "Norvale (fit)" and out[0]["a"] == "Norvale"
    assert out[0]["c"] == "Slope Difference: 1.23" and out[0]["m"] == "MSE: 1.234"
    assert out[2]["c"] is None


def test_roll_window(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 4.0)], "w array<double>, v double")
    assert df.select(arrays.roll_window("w", "v").alias("r")).first()["r"] == [2.0, 3.0, 4.0]


def test_csv_readers(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up feed rows for the test.
    with open(os.path.join(folder, "long.csv"), "w") as f:
        f.write("date,state,cases\n2021-01-01,Aldmere,5\n2021-01-02,Aldmere,7\n")
    long = scan_csv_long(spark, os.path.join(folder, "long.csv"), "date string, state string, cases string")
    assert long.count() == 2 and long.schema["cases"].dataType.simpleString() == "string"
    inferred = scan_csv_long(spark, os.path.join(folder, "long.csv"))
    assert inferred.schema["cases"].dataType.simpleString() == "int"
    with open(os.path.join(folder, "wide.csv"), "w") as f:
        f.write("Province/State,Country/Region,1/22/20,1/23/20\n,Valdoria,1,3\nNorth,Cressland,,2\n")
    rows = scan_csv_wide(spark, os.path.join(folder, "wide.csv"), ["Province/State", "Country/Region"])
    got = sorted((r["Country/Region"], str(r["ds"]), r["cases"]) for r in rows.collect())
    assert got == [("Cressland", "2020-01-23", 2), ("Valdoria", "2020-01-22", 1), ("Valdoria", "2020-01-23", 3)]
    assert rows.where(F.col("Province/State").isNull()).count() == 2
