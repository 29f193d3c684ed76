"""Column expressions on small hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.functions.bitmaps import active_days, append_activity_bit, current_streak, day_string, longest_streak
from dayloom.functions.events import in_local_days, is_json_object, json_scalar, local_day, platform_to_os
from dayloom.functions.metrics import attributed_installs, blank_to_decimal
from dayloom.functions.names import game_from_campaign, os_from_ad_name, os_from_campaign
from dayloom.sources.schemas import ACTION


def _utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_local_day_turns_at_16_utc(spark):
    rows = [(_utc(2024, 1, 1, 15, 59, 59),), (_utc(2024, 1, 1, 16, 0, 0),), (_utc(2024, 1, 1, 2, 0),)]
    df = spark.createDataFrame(rows, "time timestamp")
    got = [r[0] for r in df.select(local_day("time")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 1)]


def test_local_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(_utc(2024, 1, 1, 16, 0, 0),)], "time timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(local_day("time")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_local_day_range_is_pushed_to_parquet(spark, tmp_path):
    df = spark.createDataFrame([(_utc(2024, 1, 1, 16, 0, 0),)], "time timestamp")
    df.write.parquet(str(tmp_path / "t"))
    plan = (
        spark.read.parquet(str(tmp_path / "t"))
        .where(in_local_days("time", dt.date(2024, 1, 2), dt.date(2024, 1, 2)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(time" in plan and "LessThan(time" in plan


def test_json_scalar_rules(spark):
    # Payloads made up for the test, covering each malformed shape.
    rows = [
        ('{"uid":"12","platform":"ios"}', "12"),
        ('{"uid": 100000000007}', "100000000007"),
        ('{"uid":" 12"}', " 12"),
        ('{"uid":{"id":"5"}}', None),
        ('{"uid":["7"]}', None),
        ('{"uid":null}', None),
        ('{"platform":"ios"}', None),
        ('{"uid":"1","platform":"and', None),
        (None, None),
        ('{"uid":"{x"}', "{x"),
        ('{"a":{"uid":"9"}}', None),
    ]
    df = spark.createDataFrame(rows, "data string, want string")
    for data, got, want in df.select("data", json_scalar("data", "uid"), "want").collect():
        assert got == want, data


def test_json_object_check(spark):
    rows = [('{"a":1}', True), ('{"a":', False), ("[1]", False), ('"x"', False), (None, False)]
    df = spark.createDataFrame(rows, "data string, want boolean")
    for data, got, want in df.select("data", is_json_object("data"), "want").collect():
        assert got == want, data


def test_platform_to_os_is_case_sensitive(spark):
    df = spark.createDataFrame([("android",), ("ios",), ("Android",), ("IOS",), ("web",), (None,)], "p string")
    assert [r[0] for r in df.select(platform_to_os("p")).collect()] == ["gp", "ios", None, None, None, None]


def test_name_parsing(spark):
    rows = [
        ("iOS-Alpha-US-1", "ios", None, "alpha"),
        ("GP-Mosbrook-2", "gp", None, "mossbrook"),
        ("GP-Alpha", "gp", None, None),
        ("GP-no game-Beta-1", "gp", None, "beta"),
        ("安卓-Beta-1", "安卓", None, "beta"),
        ("Promo - iOS - v2", None, "ios", None),
        ("Promo – iOS – v2", None, None, None),
    ]
    df = spark.createDataFrame(rows, "name string, os_c string, os_a string, game string")
    out = df.select(
        "name", os_from_campaign("name"), os_from_ad_name("name"), game_from_campaign("name"), "os_c", "os_a", "game"
    ).collect()
    for name, oc, oa, g, want_oc, want_oa, want_g in out:
        assert (oc, oa, g) == (want_oc, want_oa, want_g), name


def _action(click=None, view=None, skan=None, kind="mobile_app_install"):
    return (kind, None, click, view, skan)


def test_install_attribution_table(spark):
    schema = T.StructType(
        [
            T.StructField("setting", T.StringType()),
            T.StructField("actions", T.ArrayType(ACTION)),
            T.StructField("want", T.StringType()),
        ]
    )
    rows = [
        ("1d_view_1d_click", [_action("3", "2")], "5"),
        ("1d_view_1d_click", [_action("3"), _action("9")], "3"),
        ("1d_view_1d_click", [_action(view="2")], "2"),
        ("1d_view_1d_click", [_action("3.0", "2")], "2"),
        ("1d_view_1d_click", [_action(skan="4")], None),
        ("1d_click", [_action("3", "2")], "3"),
        ("1d_click", [_action(view="2")], ""),
        ("skan", [_action(skan="4")], "4"),
        ("skan", [_action("3")], None),
        ("7d_click", [_action("3")], "0"),
        (None, [_action("3")], "0"),
        ("1d_click", [_action("9", kind="link_click"), _action("1")], "1"),
        ("1d_click", [_action("9", kind="link_click")], ""),
        ("skan", [], ""),
        ("skan", None, ""),
    ]
    df = spark.createDataFrame(rows, schema)
    for setting, got, want in df.select("setting", attributed_installs("actions", "setting"), "want").collect():
        assert got == want, setting


def test_blank_to_decimal(spark):
    df = spark.createDataFrame([("12.5",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(blank_to_decimal("v")).collect()]
    assert [None if g is None else float(g) for g in got] == [12.5, 0.0, None]


def test_blank_to_decimal_rejects_text(spark):
    df = spark.createDataFrame([("1,234",)], "v string")
    try:
        df.select(blank_to_decimal("v")).collect()
    except Exception:
        return
    raise AssertionError("a non-numeric metric must fail the job")


def test_bitmap_expressions(spark):
    df = spark.createDataFrame([("1101110", [0, 3, 4], 6)], "b string, idx array<int>, w int")
    row = df.select(
        active_days("b"),
        longest_streak("b"),
        current_streak("b"),
        append_activity_bit("b", F.lit(True)),
        append_activity_bit("b", F.lit(None).cast("boolean")),
        day_string("idx", 6),
        day_string(F.array().cast("array<int>"), 3),
    ).first()
    assert tuple(row) == (5, 3, 0, "11011101", "11011100", "100110", "000")
