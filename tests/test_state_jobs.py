"""Upkeep of the stored user state on small rows made up for these tests."""

import csv
import datetime as dt
import io
import random

import pytest

from dayloom.operators.history import counted, history_changes, intervals, snapshot_on
from dayloom.operators.membership import base_ledger
from dayloom.operators.player_sketches import daily_sketches, weekly_overlap
from dayloom.operators.snapshot import register_range
from dayloom.plans import state_jobs
from dayloom.plans.user_jobs import build_activity_days, build_register_days, resume_register
from dayloom.plans.warehouse import Warehouse
from dayloom.session import new_work_dir
from dayloom.sources.schemas import BITMAP, EVENT_LOG, SNAPSHOT

STATE = dt.date(2025, 2, 28)
FIRST = dt.date(2025, 3, 1)


def day(n):
    return FIRST + dt.timedelta(days=n - 1)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_work_dir(spark, "state-jobs"))


def event(n, uid, platform="ios", late=0):
    at = dt.datetime(2025, 3, n, 3, tzinfo=dt.timezone.utc)
    return at, "g", f'{{"uid":"{uid}","platform":"{platform}"}}', at + dt.timedelta(days=late)


def snapshot(spark, *rows):
    return spark.createDataFrame([(STATE, r, "g", os, uid) for r, os, uid in rows], SNAPSHOT)


def expanded(rows):
    return sorted((tuple(r) for r in rows.collect()), key=str)


def test_history_gives_back_every_snapshot(spark, wh):
    old = dt.date(2025, 1, 5)
    previous = snapshot(spark, (old, "ios", "a"), (old, "ios", "a"), (old, "gp", "b"), (old, None, "c"))
    log = spark.createDataFrame([event(1, "n"), event(1, "a"), event(2, "a"), event(2, "a"), event(3, "n"), event(3, "n"), event(3, "x", "web"), event(3, "x", "web")], EVENT_LOG)
    state_jobs.start_history(wh, previous)
    for n in (1, 2, 3, 3):
        state_jobs.extend_history(wh, log, day(n), day(n))
    stored = wh.history.read()
    # Only the rows that change on a day are written for it.
    assert {str(r["first_day"]): r["count"] for r in stored.groupBy("first_day").count().collect()} == {"2025-02-28": 3, "2025-03-01": 1, "2025-03-02": 1, "2025-03-03": 2}
    build_register_days(wh, log, day(1), day(4), previous=previous)
    for n in (1, 2, 3, 4):
        assert expanded(snapshot_on(stored, day(n))) == expanded(wh.snapshot.scan_day(day(n)))
    runs = [(r["copies"], r["first_day"], r["last_day"]) for r in intervals(stored, day(1), day(4)).where("uid = 'a'").orderBy("first_day").collect()]
    assert runs == [(2, day(1), day(1)), (4, day(2), None)]


def test_history_of_a_range_equals_single_days(spark):
    rng = random.Random(3)
    old = dt.date(2025, 1, 5)
    history = counted(snapshot(spark, *[(old, "ios", u) for u in "aabcd"]))
    events = spark.createDataFrame([(day(rng.randint(1, 5)), "g", rng.choice(["ios", "gp", None]), rng.choice("abcdefgh")) for _ in range(60)], "reg_date date, game_name string, os string, uid string")
    at_once = history.unionByName(history_changes(history, events))
    stepwise = history
    for n in range(1, 6):
        step = history_changes(stepwise, events.where(events["reg_date"] == day(n)))
        stepwise = spark.createDataFrame([*stepwise.collect(), *step.collect()], history.schema)
    assert expanded(at_once.select(*history.columns)) == expanded(stepwise)


def test_faulty_bitmaps_are_left_out_of_the_next_day(spark, wh):
    reg = dt.date(2025, 2, 27)
    bitmaps = spark.createDataFrame(
        [(STATE, reg, "g", "ios", uid, b) for uid, b in [("good", "10"), ("short", "1"), ("twice", "11"), ("twice", "11"), ("chars", "1x"), ("first", "01"), ("unknown", "10"), (None, "10")]], BITMAP
    )
    known = snapshot(spark, *[(reg, "ios", u) for u in ("good", "short", "twice", "chars", "first", None)])
    for _ in range(2):
        assert state_jobs.quarantine_bitmaps(wh, bitmaps, known) == 6
    problems = {r["uid"]: r["problems"] for r in wh.quarantine.read().collect()}
    assert problems == {"short": ["length"], "twice": ["duplicate"], "chars": ["chars"], "first": ["first"], "unknown": ["no_snapshot"]}
    nothing = spark.createDataFrame([], EVENT_LOG)
    build_register_days(wh, nothing, day(1), day(1), previous=known)
    build_activity_days(wh, spark.createDataFrame([event(1, "good")], EVENT_LOG), day(1), day(1), previous=bitmaps)
    assert {(r["uid"], r["bitmap"]) for r in wh.bitmap.scan_day(day(1)).collect()} == {("good", "101"), (None, "100")}


def test_late_logins_are_patched_on_reading(spark, wh):
    log = [event(1, "a"), event(2, "a", late=1), event(2, "b", late=1), event(2, "b"), event(3, "c", late=2), event(1, "d", late=3)]
    stored = [(day(3), day(1), "g", os, uid, b) for os, uid, b in [("ios", "a", "100"), ("gp", "a", "100"), ("ios", "b", "110"), ("ios", "d", "100")]]
    wh.bitmap.replace_day(spark.createDataFrame(stored, BITMAP), day(3))
    files = wh.bitmap._files(day(3))
    assert state_jobs.patch_late_logins(wh, spark.createDataFrame(log, EVENT_LOG), day(3)) == 1
    assert [tuple(r) for r in wh.patches.read().collect()] == [(day(2), "g", "a", 2)]
    assert {(r["os"], r["uid"], r["bitmap"]) for r in state_jobs.patched_bitmaps(wh, day(3)).collect()} == {("ios", "a", "110"), ("gp", "a", "110"), ("ios", "b", "110"), ("ios", "d", "100")}
    assert wh.bitmap._files(day(3)) == files


def test_ledger_of_the_active_base(spark):
    last = day(20)
    # Active on days 1, 2 and 12 of the twenty; the second bitmap of the player adds day 9.
    rows = [("a", "11000000000100000000"), ("a", "100000000000"), ("b", "0" * 20), (None, "1" * 20)]
    bitmaps = spark.createDataFrame([(last, day(1), "g", "ios", uid, b) for uid, b in rows], BITMAP)
    found = {r["day"]: tuple(r)[2:] for r in base_ledger(bitmaps, day(2), last).collect()}
    active = {1, 2, 9, 12}
    assert len(found) == 19
    for n in range(2, 21):
        before, now = (any(d in active for d in range(m - 6, m + 1)) for m in (n - 1, n))
        ever = any(d < n for d in active)
        assert found[day(n)] == (before, now and not before and not ever, now and not before and ever, before and not now, now), n


def test_weekly_overlap_from_daily_sketches(spark):
    rows = [("g", day(1), "a"), ("g", day(8), "a"), ("g", day(8), "b"), ("h", day(5), "b"), ("h", day(5), "c"), ("i", day(8), "a"), ("i", day(8), None)]
    sketches = daily_sketches(spark.createDataFrame(rows, "game_name string, local_day date, uid string"))
    found = {(r["game_name"], r["day"]): tuple(r)[2:] for r in weekly_overlap(sketches, day(8), day(9)).collect()}
    assert found[("g", day(8))] == (2, 1, 2)
    assert found[("h", day(8))] == (2, 0, 1)
    assert found[("i", day(8))] == (1, 0, 1)


def csv_rows(text):
    return [r for r in csv.reader(io.StringIO(text, newline=""), strict=False) if r]


def test_resume_begins_at_the_first_unfinished_day(spark, wh):
    log = spark.createDataFrame([event(n, f"u{n}") for n in range(1, 5)], EVENT_LOG)
    build_register_days(wh, log, day(1), day(3))
    wh.snapshot.clear_day(day(2))
    assert resume_register(wh, log, day(4)) == day(2)
    assert [wh.snapshot.row_count(day(n)) for n in (1, 2, 3, 4)] == [1, 2, 3, 4]


def test_a_failed_swap_leaves_its_days_unfinished(spark, wh, monkeypatch):
    rows = register_range(snapshot(spark, (STATE, "ios", "a")), spark.createDataFrame([], "reg_date date, game_name string, os string, uid string"), day(1), day(2))
    wh.snapshot.replace_days(rows, [day(1), day(2)])
    files, table = wh.snapshot._files, wh.snapshot
    states = iter([files(day(1)), files(day(2)), files(day(1)), []])
    monkeypatch.setattr(table, "_files", lambda d: next(states))
    stray = rows.withColumn("dtstatdate", rows["reg_date"])
    with pytest.raises(Exception, match="outside the days"):
        table.replace_days(stray, [day(1), day(2)])
    assert table.committed_days() == [day(1)]


def test_one_log_for_each_game(spark, wh):
    log = spark.createDataFrame([event(1, "a")], EVENT_LOG)
    build_register_days(wh, {"one": log, "two": log}, day(1), day(1))
    build_activity_days(wh, {"one": log}, day(1), day(1))
    assert {(r["game_name"], r["uid"], r["bitmap"]) for r in wh.bitmap.read().collect()} == {("one", "a", "1"), ("two", "a", "1")}
