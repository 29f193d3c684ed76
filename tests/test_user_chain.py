"""The snapshot and bitmap chains on hand-built events, and chain/rebuild equivalence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayloom.plans.game_repair import repair_activity_games, repair_register_games
from dayloom.plans.user_jobs import build_activity_days, build_register_days, day_list, resume_register
from dayloom.plans.warehouse import Warehouse
from dayloom.sources import landed
from dayloom.sources.schemas import EVENT_LOG
from dayloom.sources.store import GapError
from dayloom.session import new_work_dir

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)


def _utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    # Event payloads made up for the test.
    out = []
    for ts, uid, platform in rows:
        fields = []
        if uid is not None:
            fields.append(f'"uid":"{uid}"')
        if platform is not None:
            fields.append(f'"platform":"{platform}"')
        out.append((ts, "alpha", "{" + ",".join(fields) + "}", ts))
    return spark.createDataFrame(out, EVENT_LOG)


@pytest.fixture(scope="module")
def three_days(spark):
    reg = _log(
        spark,
        [
            (_utc(2024, 1, 1, 2), "u1", "android"),
            (_utc(2024, 1, 1, 15, 59, 59), "u2", "ios"),
            (_utc(2024, 1, 1, 16), "u3", "ios"),
            (_utc(2024, 1, 1, 3), "u4", "web"),
            (_utc(2024, 1, 2, 3), "u4", "web"),
            (_utc(2024, 1, 2, 4), "u1", "ios"),
            (_utc(2024, 1, 2, 5), "u2", "ios"),
            (_utc(2024, 1, 2, 6), "u2", "ios"),
            (_utc(2024, 1, 3, 1), None, "android"),
        ],
    )
    logins = _log(
        spark,
        [
            (_utc(2024, 1, 2, 1), "u1", None),
            (_utc(2024, 1, 2, 2), "u1", None),
            (_utc(2024, 1, 2, 16), "u2", None),
            (_utc(2024, 1, 3, 1), "u4", None),
            (_utc(2024, 1, 3, 2), "u9", None),
            (_utc(2024, 1, 3, 3), None, None),
        ],
    )
    wh = Warehouse(spark, new_work_dir(spark, "chain-test"))
    for day in (D1, D2, D3):
        build_register_days(wh, reg, day, day)
        build_activity_days(wh, logins, day, day)
    return wh, reg, logins


def test_daily_row_counts(three_days):
    wh, _, _ = three_days
    assert [wh.snapshot.row_count(d) for d in (D1, D2, D3)] == [3, 7, 8]
    assert [wh.bitmap.row_count(d) for d in (D1, D2, D3)] == [3, 6, 7]


def test_third_day_state(three_days):
    wh, _, _ = three_days
    snap = [(r.uid, r.os, r.reg_date) for r in wh.snapshot.scan_day(D3).collect()]
    assert snap.count(("u2", "ios", D1)) == 2
    bitmaps = {(r.uid, r.os, r.reg_date): r.bitmap for r in wh.bitmap.scan_day(D3).collect()}
    assert bitmaps == {
        ("u1", "gp", D1): "110",
        ("u1", "ios", D2): "10",
        ("u2", "ios", D1): "101",
        ("u3", "ios", D2): "10",
        ("u4", None, D1): "101",
        ("u4", None, D2): "11",
        (None, "gp", D3): "1",
    }


def test_range_equals_chain(spark, three_days):
    wh, reg, logins = three_days
    other = Warehouse(spark, new_work_dir(spark, "range-test"))
    build_register_days(other, reg, D1, D3)
    build_activity_days(other, logins, D1, D3)
    for a, b in ((wh.snapshot, other.snapshot), (wh.bitmap, other.bitmap)):
        assert sorted(map(tuple, a.scan_days(D1, D3).collect()), key=str) == sorted(
            map(tuple, b.scan_days(D1, D3).collect()), key=str
        )


def test_rerun_is_idempotent_and_other_days_untouched(spark, three_days):
    wh, reg, _ = three_days
    before = sorted(map(tuple, wh.snapshot.read().collect()), key=str)
    build_register_days(wh, reg, D2, D2)
    assert sorted(map(tuple, wh.snapshot.read().collect()), key=str) == before


def test_gap_refuses_then_allows(spark, three_days):
    _, reg, _ = three_days
    wh = Warehouse(spark, new_work_dir(spark, "gap-test"))
    build_register_days(wh, reg, D1, D1)
    with pytest.raises(GapError):
        build_register_days(wh, reg, D3, D3)
    build_register_days(wh, reg, D3, D3, allow_gap=True)
    assert wh.snapshot.row_count(D3) > 0


def test_empty_result_clears_the_day(spark, three_days):
    _, reg, _ = three_days
    wh = Warehouse(spark, new_work_dir(spark, "empty-test"))
    build_register_days(wh, reg, D1, D1)
    assert wh.snapshot.row_count(D1) == 3
    empty = reg.where(F.lit(False))
    build_register_days(wh, empty, D1, D1)
    assert wh.snapshot.row_count(D1) == 0


def test_resume_replaces_half_written_day(spark, three_days):
    wh_full, reg, _ = three_days
    wh = Warehouse(spark, new_work_dir(spark, "resume-test"))
    build_register_days(wh, reg, D1, D1)
    half = wh_full.snapshot.scan_day(D2).limit(2)
    half.write.mode("append").partitionBy("dtstatdate").parquet(wh.snapshot.root)
    assert resume_register(wh, reg, D3) == D2
    assert sorted(map(tuple, wh.snapshot.scan_days(D2, D3).collect()), key=str) == sorted(
        map(tuple, wh_full.snapshot.scan_days(D2, D3).collect()), key=str
    )


def test_bitmap_needs_its_snapshot(spark, three_days):
    _, _, logins = three_days
    wh = Warehouse(spark, new_work_dir(spark, "needs-snapshot"))
    with pytest.raises(RuntimeError):
        build_activity_days(wh, logins, D1, D1)


def test_chain_equals_rebuild_on_dirty_tables(spark, tables_odd):
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 4)
    reg = landed.register_log(spark, tables_odd)
    logins = landed.login_log(spark, tables_odd)
    chain = Warehouse(spark, new_work_dir(spark, "odd-chain"))
    rebuilt = Warehouse(spark, new_work_dir(spark, "odd-rebuild"))
    prev_s = landed.user_reg_prev(spark, tables_odd)
    prev_b = landed.user_bitmap_prev(spark, tables_odd)
    build_register_days(chain, reg, first, first, previous=prev_s)
    build_activity_days(chain, logins, first, first, previous=prev_b)
    for day in day_list(first + dt.timedelta(days=1), last):
        build_register_days(chain, reg, day, day)
        build_activity_days(chain, logins, day, day)
    build_register_days(rebuilt, reg, first, last, previous=prev_s)
    build_activity_days(rebuilt, logins, first, last, previous=prev_b)
    for a, b in ((chain.snapshot, rebuilt.snapshot), (chain.bitmap, rebuilt.bitmap)):
        left = a.scan_days(first, last).groupBy(*a.columns).count()
        right = b.scan_days(first, last).groupBy(*b.columns).count()
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_hot_copies_spread_gives_same_rows(spark):
    from dayloom.operators.snapshot import register_range

    # A stored key repeated 10,000 times (made up for the test) next to ordinary rows.
    prev = spark.createDataFrame(
        [(D1, "alpha", "gp", "hot")] * 10000 + [(D1, "alpha", "ios", "u1"), (D1, "alpha", None, "u2")],
        "reg_date date, game_name string, os string, uid string",
    )
    events = spark.createDataFrame(
        [(D2, "alpha", "gp", "hot"), (D2, "alpha", "gp", "hot"), (D3, "alpha", "gp", "new")],
        "reg_date date, game_name string, os string, uid string",
    )
    spread = register_range(prev, events, D2, D3, chunk=1000)
    plain = register_range(prev, events, D2, D3, chunk=1000000)
    a, b = spread.groupBy(*spread.columns).count(), plain.groupBy(*plain.columns).count()
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert spread.where("uid = 'hot' AND dtstatdate = DATE'2024-01-03'").count() == 20000


def test_equal_rows_without_uid_are_made_by_several_tasks(spark):
    from dayloom.operators.snapshot import register_range

    # One large group of equal rows and one of equal events, made up for the test.
    columns = "reg_date date, game_name string, os string, uid string"
    prev = spark.createDataFrame([(D1, "alpha", "gp", None)] * 8000, columns).repartition(4)
    events = spark.createDataFrame([(D2, "alpha", "gp", None)] * 8000, columns)
    out = register_range(prev, events, D2, D2, chunk=500).groupBy("reg_date", F.spark_partition_id().alias("task")).count()
    for day in (D1, D2):
        counts = [r["count"] for r in out.where(F.col("reg_date") == F.lit(day)).collect()]
        assert sum(counts) == 8000 and len(counts) > 1


def test_range_writes_few_files_per_day(spark, three_days):
    _, reg, _ = three_days
    wh = Warehouse(spark, new_work_dir(spark, "files-test"))
    build_register_days(wh, reg, D1, D3)
    assert len(wh.snapshot.read().inputFiles()) == 3


def test_repair_changes_the_chosen_game_only(spark, three_days):
    _, reg, logins = three_days
    both = reg.union(reg.withColumn("game_name", F.lit("beta")))
    played = logins.union(logins.withColumn("game_name", F.lit("beta")))
    wh = Warehouse(spark, new_work_dir(spark, "repair-test"))
    with pytest.raises(GapError):
        repair_register_games(wh, both, ["alpha"], D2, D3)
    build_register_days(wh, both, D1, D1)
    build_activity_days(wh, played, D1, D1)
    # Days 2 and 3 are first built without their events, as if all had landed late.
    build_register_days(wh, both.limit(0), D2, D3)
    build_activity_days(wh, played.limit(0), D2, D3)
    for _ in range(2):
        repair_register_games(wh, both, ["alpha"], D2, D3)
        repair_activity_games(wh, played, ["alpha"], D2, D3)
        day = wh.bitmap.scan_day(D3)
        found = {(r.game_name, r.uid, r.os, r.reg_date): r.bitmap for r in day.collect()}
        assert day.count() == 10
        assert found["alpha", "u2", "ios", D1] == "101" and found["alpha", "u3", "ios", D2] == "10"
        assert {k[1]: v for k, v in found.items() if k[0] == "beta"} == {"u1": "100", "u2": "100", "u4": "100"}


def test_repair_leaves_the_bitmaps_of_a_day_in_place(spark, three_days, written_plans):
    _, reg, logins = three_days
    both = reg.union(reg.withColumn("game_name", F.lit("beta")))
    wh = Warehouse(spark, new_work_dir(spark, "repair-shuffles"))
    build_register_days(wh, both, D1, D3)
    build_activity_days(wh, logins.limit(0), D1, D3)
    before = wh.bitmap.read().where("game_name = 'beta'").collect()
    written_plans.clear()
    repair_activity_games(wh, logins, ["alpha"], D2, D3, previous=wh.bitmap.scan_day(D1))
    assert sorted(wh.bitmap.read().where("game_name = 'beta'").collect(), key=str) == sorted(before, key=str)
    assert ["Exchange" in plan for plan in written_plans["dwm_full_user_active_bitmap"]] == [False]
