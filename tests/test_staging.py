"""Staging of landed rows: white space in every form, and one sort to drop repeated rows."""

from waitlens import schema as S
from waitlens.functions.text import WHITE_SPACE, ustrip
from waitlens.operators.staging import distinct_sheet_rows


def test_every_white_space_is_stripped(spark):
    assert set(WHITE_SPACE) == {chr(c) for c in range(0x11000) if chr(c).isspace()} - set("\x1c\x1d\x1e\x1f")
    texts = [f"{c}a{c} b{c}{c}" for c in WHITE_SPACE] + [WHITE_SPACE, "", "\x1fa", "\u200ba"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(ustrip("t")).collect()]
    assert got == [f"a{c} b" for c in WHITE_SPACE] + ["", "", "\x1fa", "\u200ba"]


def test_landed_rows_are_sorted_once(spark):
    rows = distinct_sheet_rows(spark.createDataFrame([], S.SHEET_ROWS_SCHEMA))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
