"""The event log by day on small rows made up for these tests."""

import datetime as dt

from dayloom.plans.warehouse import Warehouse
from dayloom.session import new_work_dir
from dayloom.streaming.event_log import EventDayLog

ROWS = "source string, time timestamp, game_name string, data string, load_time timestamp"


def at(day, hour=3):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def state(log):
    return {(r["source"], r["local_day"].day, r["data"]): (r["landings"], r["first_load_time"].day) for r in log.events().collect()}


def test_a_replayed_batch_counts_once_and_other_days_stay(spark):
    log = EventDayLog(Warehouse(spark, new_work_dir(spark, "event-log")))
    first = spark.createDataFrame([("login", at(1), "g", "a", at(5)), ("login", at(1), "g", "a", at(4)), ("login", at(2), "g", None, at(2)), ("register", at(1, 16), "g", "a", at(3))], ROWS)
    late = spark.createDataFrame([("login", at(1), "g", "a", at(3)), ("login", at(1), "g", "b", at(6))], ROWS)
    log.on_batch(first, 0)
    after = {("login", 1, "a"): (2, 4), ("login", 2, None): (1, 2), ("register", 2, "a"): (1, 3)}
    assert state(log) == after
    untouched = log.table._files(dt.date(2025, 3, 2))
    for _ in range(2):
        log.on_batch(late, 1)
        assert state(log) == after | {("login", 1, "a"): (3, 3), ("login", 1, "b"): (1, 6)}
    assert log.table._files(dt.date(2025, 3, 2)) == untouched


def test_events_are_shuffled_once_for_a_merge(spark, written_plans):
    log = EventDayLog(Warehouse(spark, new_work_dir(spark, "event-log-shuffles")))
    for batch_id in range(2):
        log.on_batch(spark.createDataFrame([("login", at(1), "g", "a", at(5)), ("login", at(2), "g", None, at(4))], ROWS), batch_id)
    assert state(log) == {("login", 1, "a"): (2, 5), ("login", 2, None): (2, 4)}
    assert [plan.count("Exchange") for plan in written_plans["event_day_log"]] == [1, 1]
