"""Days of a stored table: rows without a day, cleared days and failed writes."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from dayloom.functions.bitmaps import longest_streak
from dayloom.operators.bitmap import activity_range
from dayloom.session import new_work_dir
from dayloom.sources.store import DayTable, GapError

DAY = dt.date(2025, 3, 1)
SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n", T.IntegerType())])


@pytest.fixture
def table(spark):
    return DayTable(spark, new_work_dir(spark, "store-test"), SCHEMA, "day")


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_rows_without_a_day_are_a_day_of_their_own(spark, table):
    for _ in range(2):
        table.replace_days(rows(spark, (DAY, 1), (None, 2)), [DAY, None])
        assert sorted(r["n"] for r in table.read().collect()) == [1, 2]


def test_a_row_outside_the_days_fails_and_keeps_the_table(spark, table):
    table.replace_day(rows(spark, (DAY, 1)), DAY)
    with pytest.raises(Exception, match="outside the days"):
        table.replace_day(rows(spark, (DAY, 2), (DAY + dt.timedelta(1), 3)), DAY)
    assert [r["n"] for r in table.read().collect()] == [1]
    assert table.committed_days() == [DAY]


def test_a_cleared_day_is_a_gap(spark, table):
    second = DAY + dt.timedelta(1)
    table.replace_days(rows(spark, (DAY, 1), (second, 2)), [DAY, second])
    table.clear_day(second)
    with pytest.raises(GapError):
        table.check_gap(second + dt.timedelta(1))


def test_uids_of_any_text_stay_active(spark):
    previous = spark.createDataFrame(
        [(dt.date(2025, 2, 1), "g", "gp", "\u0000a", "1"), (dt.date(2025, 2, 1), "g", "gp", None, "1")],
        "reg_date date, game_name string, os string, uid string, bitmap string",
    )
    seeds = spark.createDataFrame([], "dtstatdate date, reg_date date, game_name string, os string, uid string")
    active = spark.createDataFrame([("g", DAY, "\u0000a")], "game_name string, local_day date, uid string")
    found = {r["uid"]: r["bitmap"] for r in activity_range(previous, seeds, active, DAY, DAY).collect()}
    assert found == {"\u0000a": "11", None: "10"}


def test_streaks_break_at_anything_but_one(spark):
    (row,) = spark.createDataFrame([("1x1101",)], "b string").select(longest_streak("b").alias("n")).collect()
    assert row["n"] == 2
