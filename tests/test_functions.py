import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vizframe.functions.levels import canonical_year_group
from vizframe.functions.register import normalise_code, normalise_session
from vizframe.operators import compare, encode, trend
from vizframe.operators.points import xy_points
from vizframe.sources import returns_csv as csv
from vizframe.sources.io import load_table, read_view, write_view


def _one(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


TREND_CASES = [
    ("exact line", [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], (3, 2.0, 1.0, 1.0)),
    ("noisy", [(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], (5, 0.6, 2.2, 0.6)),
    ("missing values", [(1.0, 3.0), (2.0, 5.0), (3.0, None), (None, 9.0), (float("nan"), 1.0),
                        (float("inf"), 2.0)], (2, 2.0, 1.0, 1.0)),
    ("one point", [(1.0, 3.0)], (1, None, None, None)),
    ("constant x", [(2.0, 1.0), (2.0, 2.0), (2.0, 3.0)], (3, None, None, None)),
    ("constant y", [(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], (3, 0.0, 4.0, 1.0)),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("name,points,expected", TREND_CASES, ids=[c[0] for c in TREND_CASES])
def test_fit_trend_cases(spark, name, points, expected):
    df = _one(spark, points, "x double, y double")
    row = trend.fit_trend(df, "x", "y").first()
    assert row["n"] == expected[0]
    for got, want in zip((row["slope"], row["intercept"], row["r2"]), expected[1:]):
        assert _close(got, want), (name, row)


def test_compare_groups_r_rules(spark):
    df = _one(spark, [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 5.0), ("a", 4.0, 4.0), ("a", 5.0, 5.0),
                      ("b", 1.0, 4.0), ("b", 2.0, 4.0), ("c", 7.0, 1.0), (None, 1.0, 1.0), (None, 2.0, 3.0)],
              "g string, x double, y double")
    rows = {r["g"]: r for r in compare.compare_groups(df, "x", "y", by=["g"]).collect()}
    assert math.isclose(rows["a"]["r"], 0.774597, rel_tol=1e-5)
    assert rows["b"]["r"] is None and rows["b"]["y_sd"] == 0.0
    assert rows["c"]["x_sd"] is None and rows["c"]["r"] is None and rows["c"]["n"] == 1
    assert rows[None]["n"] == 2 and math.isclose(rows[None]["r"], 1.0)


def test_scale_cases(spark):
    df = _one(spark, [(1, 0.0), (2, 5.0), (3, 10.0)], "id int, v double")
    out = {r["id"]: r for r in encode.encode_size(encode.encode_colour(df, "v", discrete=False), "v").collect()}
    assert [out[i]["colour_pos"] for i in (1, 2, 3)] == [0.0, 0.5, 1.0]
    assert [round(out[i]["size"], 6) for i in (1, 2, 3)] == [1.0, 4.301163, 6.0]
    same = _one(spark, [(1, 7.0), (2, 7.0)], "id int, v double")
    assert {r["colour_pos"] for r in encode.encode_colour(same, "v", discrete=False).collect()} == {0.5}
    odd = _one(spark, [(1, 0.0), (2, 10.0), (3, None), (4, float("nan")), (5, float("inf"))], "id int, v double")
    got = {r["id"]: r["size"] for r in encode.encode_size(odd, "v").collect()}
    assert got[1] == 1.0 and got[2] == 6.0 and got[3] is None and got[4] is None and got[5] is None


def test_bins_drop_missing_and_close_top(spark):
    df = _one(spark, [(0.0, 0.0), (5.0, 5.0), (10.0, 10.0), (None, 1.0), (float("nan"), 2.0)], "x double, y double")
    grid = sorted((r["x_bin"], r["y_bin"], r["n"]) for r in compare.density_grid(df, "x", "y").collect())
    assert grid == [(0, 0, 1), (5, 5, 1), (9, 9, 1)]


def test_level_and_shape_cases(spark):
    df = _one(spark, [(1, "Year 7"), (2, "Year 10"), (3, None)], "id int, v string")
    got = {r["id"]: (r["colour_index"], r["shape"])
           for r in encode.encode_shape(encode.encode_colour(df, "v", discrete=True), "v").collect()}
    assert got == {1: (1, "triangle"), 2: (0, "circle"), 3: (None, None)}
    ordered = _one(spark, [(1, "Year 7"), (2, "Year 10"), (3, "Year 11")], "id int, v string")
    got = {r["id"]: (r["colour_index"], r["shape"]) for r in encode.encode_shape(
        encode.encode_colour(ordered, "v", True, order=["Year 7", "Year 10"]), "v", order=["Year 7", "Year 10"]).collect()}
    assert got == {1: (0, "circle"), 2: (1, "triangle"), 3: (None, None)}
    letters = _one(spark, [(i, c) for i, c in enumerate("gfedcba")], "id int, v string")
    shapes = {r["v"]: r["shape"] for r in encode.encode_shape(letters, "v").collect()}
    assert [shapes[c] for c in "abcdefg"] == ["circle", "triangle", "square", "diamond", "cross", "star", "other"]


def test_discrete_colour_takes_any_number_of_levels(spark):
    df = spark.range(900).select(F.when(F.col("id") % 3 > 0, F.format_string("v%04d", F.floor(F.col("id") / 3))).alias("v"))
    got = encode.encode_colour(df, "v", discrete=True).collect()
    assert len(got) == 900
    assert all(r.colour_index == (None if r.v is None else int(r.v[1:])) for r in got)


def test_text_that_is_no_number_is_missing(spark):
    df = _one(spark, [("1", "3"), ("2", "5"), ("n/a", "7"), ("3", ""), (None, "1")], "x string, y string")
    assert [(r.x, r.y) for r in xy_points(df, "x", "y").orderBy("x").collect()] == [(1.0, 3.0), (2.0, 5.0)]


def test_views_keep_their_values(spark, tmp_path):
    groups = ["007", "", "_", "__", "a/b=c", None]
    df = _one(spark, list(enumerate(groups)), "id int, g string")
    path = write_view(df, str(tmp_path / "view"), by=["g"])
    view = read_view(spark, path, df.schema, by=["g"])
    assert view.schema == df.schema and sorted(view.collect()) == sorted(df.collect())
    assert [r.id for r in view.where("g = ''").collect()] == [1]
    # A second run replaces the folder as a whole; an empty view can be read back.
    write_view(df.where("id < 2"), path, by=["g"])
    assert sorted(r.g for r in read_view(spark, path, df.schema, by=["g"]).collect()) == ["", "007"]
    write_view(df.where("id < 0"), path, by=["g"])
    assert read_view(spark, path, df.schema, by=["g"]).collect() == []


def test_csv_with_swapped_header_fails(spark, tmp_path):
    path = tmp_path / "points.csv"
    path.write_text("income,attendance\n1,2\n")
    right, swapped = (StructType.fromDDL(s) for s in ("income double, attendance double",
                                                      "attendance double, income double"))
    assert load_table(spark, str(path), "csv", right).collect() == [(1.0, 2.0)]
    with pytest.raises(Exception, match="(?i)header"):
        load_table(spark, str(path), "csv", swapped).collect()


YEAR_GROUPS = [
    ("Year 7", "Year 7"), ("Y7", "Year 7"), ("Yr 7", "Year 7"), ("year 7", "Year 7"), (" Year 7 ", "Year 7"),
    ("7", "Year 7"), ("Year 07", "Year 7"), ("YEAR 7", "Year 7"), ("Y 11", "Year 11"), ("Year11", "Year 11"),
    ("R", "Reception"), ("Rec", "Reception"), ("YR", "Reception"), ("reception", "Reception"),
    ("RECEPTION ", "Reception"), ("Year 12", None), ("Year 0", None), ("0", None), ("Nursery", None),
    ("", None), (None, None), ("Y", None), ("Year 7b", None), ("99999999999999999999", None),
]


def test_canonical_year_group(spark):
    df = _one(spark, [(i, t) for i, (t, _) in enumerate(YEAR_GROUPS)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", canonical_year_group("t").alias("c")).collect()}
    assert [got[i] for i in range(len(YEAR_GROUPS))] == [c for _, c in YEAR_GROUPS]


def test_mark_normalisation(spark):
    df = _one(spark, [(" p", " P.M."), ("a ", "am"), (None, "AM"), ("", " AM")], "c string, s string")
    got = [(r[0], r[1]) for r in df.select(normalise_code("c"), normalise_session("s")).collect()]
    assert got == [("P", "PM"), ("A", "AM"), (None, "AM"), ("", "AM")]


# Lines below are made up for the test, in the layout of a school's termly return.
RETURN_LINES = [
    ("4000000000015,Reception,88.3,5,0,23432", None),
    ("4000000000015, Year 8 , 94.4 ,-3.0,0,", None),
    ('4000000000084,YEAR 3,"97,5",4,0,23784', "bad_value"),
    ("4000000007552,Year 6,60.6,-1", "field_count"),
    ("4000000006415,Year 10,91.4,5,0,34628,late entry", "field_count"),
    (",Year 5,92.2,1,0,43234", "bad_pupil_id"),
    ("4000000001828,Year 06,n/a,1,0,45213", "bad_value"),
    ("4000000001592,Year 5,,4,0,22691", "bad_value"),
    ("4000000000001,Year 5,101,4,0,22691", "bad_value"),
    ("4000000000001,Year 5,99,4.5,0,22691", "bad_value"),
    ("4000000000001,Year 5,99,4,-1,22691", "bad_value"),
    ("4000000000001,Year 5,99,4,0,-5", "bad_value"),
    ('4000000000001,"Year 5"zzz,99,4,0,1', "field_count"),
    ('4000000000001,"Year ""5""",99,4,0,1', None),
]


def test_return_line_rules(spark):
    df = _one(spark, [(line,) for line, _ in RETURN_LINES], "line string")
    p = df.select(csv.parse_line(csv.clean_line("line")).alias("p"))
    out = p.select(F.col("p.reason").alias("r"), F.col("p.behaviour").alias("b"), F.col("p.income").alias("i"),
                   F.col("p.year_group").alias("y"))
    rows = out.collect()
    assert [r["r"] for r in rows] == [want for _, want in RETURN_LINES]
    assert rows[1]["b"] == -3 and rows[1]["i"] is None and rows[1]["y"] == "Year 8"
    assert rows[-1]["y"] == 'Year "5"'


def test_clean_line_and_skips(spark):
    df = _one(spark, [("﻿pupil_id,year_group\r",), ("  \r",), (",,,,,",), ("1,a, \r",)], "line string")
    rows = df.select(csv.clean_line("line").alias("c")).select("c", csv.is_skipped(F.col("c")).alias("s")).collect()
    assert [(r["c"], r["s"]) for r in rows] == [("pupil_id,year_group", False), ("", True), (",,,,,", True),
                                                ("1,a,", False)]


def test_long_quoted_field_of_a_return(spark):
    # Text made up for this test.
    long = "x" * 100_000 + '""' * 5_000
    fields = spark.createDataFrame([(f'1,"{long}",2',)], "line string").select(csv.split_fields(F.col("line"))).first()[0]
    assert fields == ["1", f'"{long}"', "2"]
