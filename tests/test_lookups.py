"""Finding a series by the name that someone typed."""

from __future__ import annotations

from panelcast.operators.overlay import match_names


def test_exact_names_come_first_and_others_match_without_case_and_outer_blanks(spark):
    names = spark.createDataFrame([("Ñandúa",), ("Norvale",), ("NORVALE",), ("Groß",)], "state string")
    typed = ["Norvale", " norvale\u2003", "\tÑANDÚA ", "gross", "Nandua", "Nor vale", "", None]
    requests = spark.createDataFrame(list(enumerate(typed)), "request_id long, state string")
    found = {(r.request_id, r.state, r.normalised) for r in match_names(requests, names, "state").collect()}
    assert found == {(0, "Norvale", False), (1, "Norvale", True), (1, "NORVALE", True), (2, "Ñandúa", True), (3, "Groß", True)}
