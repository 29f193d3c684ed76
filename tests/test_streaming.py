"""Stream maintenance ends in the same state as the batch rebuild, and replays are idempotent."""

import datetime as dt

from pyspark.sql import functions as F

from dayloom.functions.events import local_day
from dayloom.operators.expand import repeat_rows
from dayloom.plans.user_jobs import build_activity_days, build_register_days
from dayloom.plans.warehouse import Warehouse
from dayloom.session import new_work_dir
from dayloom.sources import landed
from dayloom.sources.schemas import EVENT_LOG
from dayloom.streaming.users import UserStreams

FIRST, LAST = dt.date(2025, 3, 1), dt.date(2025, 3, 6)


def _land(df, path, mode="errorifexists"):
    arrival = F.date_format(local_day("load_time"), "yyyy-MM-dd")
    df.withColumn("arrival", arrival).repartition("arrival").write.mode(mode).partitionBy("arrival").parquet(path)


def _stream(spark, path):
    return (
        spark.readStream.schema(spark.read.parquet(path).schema)
        .option("maxFilesPerTrigger", 2)
        .parquet(path)
        .select(*EVENT_LOG.fieldNames())
    )


def _bag(df):
    return df.groupBy(*df.columns).count()


def test_streams_equal_batch_rebuild(spark, tables_odd):
    root = new_work_dir(spark, "stream-test")
    in_window = F.col("time").between(F.lit(dt.datetime(2025, 2, 28, 16)), F.lit(dt.datetime(2025, 3, 6, 16)))
    reg = landed.register_log(spark, tables_odd).where(in_window)
    logins = landed.login_log(spark, tables_odd).where(in_window)
    _land(reg, f"{root}/reg")
    _land(logins, f"{root}/login")
    prev_s, prev_b = landed.user_reg_prev(spark, tables_odd), landed.user_bitmap_prev(spark, tables_odd)

    wh = Warehouse(spark, f"{root}/wh")
    streams = UserStreams(wh, prev_s, prev_b, FIRST, LAST)
    streams.follow_register(_stream(spark, f"{root}/reg"), f"{root}/ck-reg")
    streams.finish_snapshot()
    streams.follow_logins(_stream(spark, f"{root}/login"), f"{root}/ck-login", with_bitmap=True)
    streams.finish_bitmap()

    batch = Warehouse(spark, f"{root}/batch")
    build_register_days(batch, reg, FIRST, LAST, previous=prev_s)
    build_activity_days(batch, logins, FIRST, LAST, previous=prev_b)
    for a, b in ((wh.snapshot, batch.snapshot), (wh.bitmap, batch.bitmap)):
        left, right = _bag(a.scan_days(FIRST, LAST)), _bag(b.scan_days(FIRST, LAST))
        assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()

    # A replayed micro-batch overwrites its own output instead of adding to it.
    extra = landed.login_log(spark, tables_odd).where(in_window).orderBy("load_time", "data").limit(50)
    streams.on_login_batch(extra, 999)
    once = sorted(map(tuple, streams.daily_active.read().collect()), key=str)
    streams.on_login_batch(extra, 999)
    assert sorted(map(tuple, streams.daily_active.read().collect()), key=str) == once


def test_repeat_rows_counts_and_bounds(spark):
    df = spark.createDataFrame([("a", 1), ("b", 0), ("c", 5000), ("d", 1024)], "k string, n long")
    got = {r[0]: r[1] for r in repeat_rows(df, "n", chunk=1024).groupBy("k").count().collect()}
    assert got == {"a": 1, "c": 5000, "d": 1024}


def test_restart_neither_loses_nor_repeats(spark, tables_odd):
    from dayloom.plans.user_reports import daily_active_users

    root = new_work_dir(spark, "stream-restart")
    logins = landed.login_log(spark, tables_odd)
    cut = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
    early, late = logins.where(F.col("load_time") < F.lit(cut)), logins.where(F.col("load_time") >= F.lit(cut))
    _land(early, f"{root}/login")
    schema = spark.read.parquet(f"{root}/login").schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(f"{root}/login").select(
            *EVENT_LOG.fieldNames()
        )

    wh = Warehouse(spark, f"{root}/wh")
    streams = UserStreams(wh, landed.user_reg_prev(spark, tables_odd), None, FIRST, LAST)
    streams.follow_logins(stream(), f"{root}/ck")
    # More files land while the job is stopped; the restart continues from its checkpoint.
    _land(late, f"{root}/login", mode="append")
    restarted = UserStreams(wh, landed.user_reg_prev(spark, tables_odd), None, FIRST, LAST)
    restarted.follow_logins(stream(), f"{root}/ck")
    got = restarted.daily_active.read()
    want = daily_active_users(spark, tables_odd)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_late_rows_after_a_restart_reach_later_days(spark):
    # Players and events made up for this test.
    def log(*events):
        rows = [(dt.datetime(2025, 3, day, 4), "g", f'{{"uid": "{uid}", "platform": "ios"}}', dt.datetime(2025, 3, 5)) for day, uid in events]
        return spark.createDataFrame(rows, EVENT_LOG)

    wh = Warehouse(spark, new_work_dir(spark, "late-rows"))
    none = wh.snapshot.read(), wh.bitmap.read()

    def started():
        streams = UserStreams(wh, *none, FIRST, dt.date(2025, 3, 3))
        streams.checkpoint = "late-rows"
        return streams

    before = started()
    before.on_register_batch(log((1, "a"), (3, "b")), 0)
    before.on_login_batch(log((3, "a")), 0, with_bitmap=True)
    started().on_register_batch(log((2, "c")), 1)
    started().on_login_batch(log((2, "a")), 1, with_bitmap=True)
    uids = [sorted(r["uid"] for r in wh.snapshot.scan_day(dt.date(2025, 3, day)).collect()) for day in (1, 2, 3)]
    assert uids == [["a"], ["a", "c"], ["a", "b", "c"]]
    assert {r["uid"]: r["bitmap"] for r in wh.bitmap.scan_day(dt.date(2025, 3, 3)).collect()} == {"a": "111", "b": "1", "c": "10"}


def test_streamed_bitmap_days_are_written_without_shuffling_them(spark, written_plans):
    # Players and events made up for this test.
    def log(*events):
        rows = [(dt.datetime(2025, 3, day, 4), "g", f'{{"uid": "{uid}", "platform": "ios"}}', dt.datetime(2025, 3, 5)) for day, uid in events]
        return spark.createDataFrame(rows, EVENT_LOG)

    wh = Warehouse(spark, new_work_dir(spark, "bitmap-days"))
    streams = UserStreams(wh, wh.snapshot.read(), wh.bitmap.read(), FIRST, LAST)
    streams.on_register_batch(log((1, "a"), (2, "b")), 0)
    streams.on_login_batch(log((1, "a"), (3, "a"), (3, "b")), 0, with_bitmap=True)
    assert {(r["dtstatdate"].day, r["uid"]): r["bitmap"] for r in wh.bitmap.read().collect()} == {
        (1, "a"): "1", (2, "a"): "10", (3, "a"): "101", (2, "b"): "1", (3, "b"): "11"
    }
    plans = written_plans["dwm_full_user_active_bitmap"]
    assert plans and not any("Exchange" in plan for plan in plans)
