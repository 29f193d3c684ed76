"""Reports over players: activity, retention, the stored state and the landed logs' quality.

Every report starts from the landed logs and stored state of a tables folder.  Logins
are always reduced to distinct (game, uid, day) or counted per (game, uid, day) before
any join or per-user grouping, so an account with a large share of the log (a load-test
bot, for example) reaches the shuffle as at most one row per day and map task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.bitmaps import active_days, current_streak, longest_streak
from dayloom.functions.events import DEFAULT_TZ, is_json_object, json_scalar, local_day
from dayloom.operators.bitmap import activity_range
from dayloom.operators.events import (
    all_login_uids,
    daily_active_uids as distinct_active,
    parse_login_events,
    parse_register_events,
    register_keys,
)
from dayloom.operators.expand import repeat_rows
from dayloom.operators.snapshot import KEY, seed_rows
from dayloom.plans.state_jobs import quarantine_bitmaps
from dayloom.plans.user_queries import WINDOW_FIRST, WINDOW_LAST, new_warehouse
from dayloom.sources import landed


def _window_days(first: dt.date, last: dt.date) -> F.Column:
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def _logins(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return all_login_uids(landed.login_log(spark, tables_dir), tz)


def _active_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (game_name, uid, local_day) over the whole login log."""
    return distinct_active(_logins(spark, tables_dir))


# ---- parsed logs ------------------------------------------------------------------


def register_events_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registration row with its local day, uid, platform and os."""
    return parse_register_events(landed.register_log(spark, tables_dir))


def login_events_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every login row with its local day and uid."""
    return parse_login_events(landed.login_log(spark, tables_dir))


def daily_active_uids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active (game, local day, uid): the activity input of the bitmap."""
    return _active_days(spark, tables_dir).select("game_name", "local_day", "uid")


# ---- activity ---------------------------------------------------------------------


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct players and login rows per game and local day."""
    per_uid = _logins(spark, tables_dir).groupBy("game_name", "local_day", "uid").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_uid.groupBy("game_name", "local_day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("rows").cast("long").alias("login_rows")
    )


def approx_daily_active(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily distinct players per game (relative error about ``rsd``)."""
    return _logins(spark, tables_dir).groupBy("game_name", "local_day").agg(
        F.approx_count_distinct("uid", rsd).alias("active_users_approx")
    )


def approx_window_active(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct registered players per game and os group, beside the game's distinct active players."""
    reg = parse_register_events(landed.register_log(spark, tables_dir))
    games = reg.select("game_name").distinct()
    groups = games.select("game_name", F.explode(F.array(F.lit("gp"), F.lit("ios"), F.lit(None).cast("string"))).alias("os"))
    registered = reg.groupBy("game_name", "os").agg(F.approx_count_distinct("uid", rsd).alias("registered_approx"))
    active = _logins(spark, tables_dir).groupBy("game_name").agg(F.approx_count_distinct("uid", rsd).alias("active_approx"))
    joined = groups.join(
        registered,
        (groups["game_name"] == registered["game_name"]) & groups["os"].eqNullSafe(registered["os"]),
        "left",
    ).select(groups["game_name"], groups["os"], F.coalesce(registered["registered_approx"], F.lit(0)).alias("registered_approx"))
    return joined.join(active, "game_name", "left").select(
        "game_name", "os", "registered_approx", F.coalesce("active_approx", F.lit(0)).cast("long").alias("active_approx")
    )


def approx_heavy_login_uids(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Players holding at least ``share`` of their game's login rows, with their row counts.

    Counting per (game, uid) is a partial-then-final aggregate, so the counts are exact
    and a hot account costs one row per map task in the shuffle.
    """
    counts = _logins(spark, tables_dir).groupBy("game_name", "uid").agg(F.count(F.lit(1)).alias("logins_approx"))
    totals = counts.groupBy("game_name").agg(F.sum("logins_approx").alias("n"))
    return (
        counts.join(totals, "game_name")
        .where(F.col("logins_approx") >= F.col("n") * F.lit(share))
        .select("game_name", "uid", "logins_approx")
    )


def active_users_rolling(
    spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST
) -> DataFrame:
    """Daily, 7-day and 28-day active players per game and day, with stickiness.

    Each active day of a player covers the next 7 (or 28) days up to, not including, the
    player's next active day, so the covered spans of one player never overlap and a
    plain count per day gives the distinct players.
    """
    act = _active_days(spark, tables_dir).where(F.col("local_day").between(F.lit(first), F.lit(last)))
    nxt = F.lead("local_day").over(Window.partitionBy("game_name", "uid").orderBy("local_day"))
    spans = act.withColumn("next_day", nxt)

    def covered(width: int, name: str) -> DataFrame:
        end = F.least(
            F.date_add("local_day", width - 1),
            F.coalesce(F.date_sub("next_day", 1), F.lit(last)),
            F.lit(last),
        )
        return (
            spans.select("game_name", F.explode(F.sequence("local_day", end, F.expr("INTERVAL 1 DAY"))).alias("day"))
            .groupBy("game_name", "day")
            .agg(F.count(F.lit(1)).alias(name))
        )

    dau = act.groupBy("game_name", F.col("local_day").alias("day")).agg(F.count(F.lit(1)).alias("dau"))
    games = landed.login_log(spark, tables_dir).select("game_name").distinct()
    grid = games.select("game_name", F.explode(_window_days(first, last)).alias("day"))
    zero = F.lit(0).cast("long")
    out = (
        grid.join(dau, ["game_name", "day"], "left")
        .join(covered(7, "wau"), ["game_name", "day"], "left")
        .join(covered(28, "mau"), ["game_name", "day"], "left")
        .select(
            "game_name",
            "day",
            F.coalesce("dau", zero).alias("dau"),
            F.coalesce("wau", zero).alias("wau"),
            F.coalesce("mau", zero).alias("mau"),
        )
    )
    return out.withColumn("stickiness", F.when(F.col("mau") != 0, F.col("dau") / F.col("mau")))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and game: first and last login time, login rows and active days."""
    per_day = _logins(spark, tables_dir).groupBy("game_name", "uid", "local_day").agg(
        F.min("time").alias("first_login"), F.max("time").alias("last_login"), F.count(F.lit(1)).alias("rows")
    )
    return per_day.groupBy("game_name", "uid").agg(
        F.min("first_login").alias("first_login"),
        F.max("last_login").alias("last_login"),
        F.sum("rows").cast("long").alias("login_rows"),
        F.count(F.lit(1)).alias("active_days"),
    )


def top_login_uids(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` players by login rows per game (ties to the smaller uid).

    The rank filter lets Spark keep a per-task top ``k`` before the shuffle, so a game's
    whole player list never meets in one task.
    """
    counts = _logins(spark, tables_dir).groupBy("game_name", "uid").agg(F.count(F.lit(1)).alias("logins"))
    order = Window.partitionBy("game_name").orderBy(F.col("logins").desc(), F.col("uid").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("game_name", "rank", "uid", "logins")
    )


def reactivated_users(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2025, 3, 9), last: dt.date = WINDOW_LAST, idle: int = 7
) -> DataFrame:
    """Players back after at least ``idle`` inactive days, per game and day."""
    act = _active_days(spark, tables_dir)
    prev = F.lag("local_day").over(Window.partitionBy("game_name", "uid").orderBy("local_day"))
    back = (
        act.withColumn("prev_day", prev)
        .where(F.col("local_day").between(F.lit(first), F.lit(last)))
        .where(F.datediff("local_day", "prev_day") > idle)
    )
    return back.groupBy("game_name", F.col("local_day").alias("day")).agg(F.count(F.lit(1)).alias("reactivated"))


# ---- registrations and retention --------------------------------------------------


def _events(spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST):
    return register_keys(landed.register_log(spark, tables_dir), first, last)


def _all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = parse_register_events(landed.register_log(spark, tables_dir))
    return ev.select(F.col("local_day").alias("reg_date"), "game_name", "os", "uid")


def cohort_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL (game, os, uid) with registration events and no stored snapshot row, with their first day."""
    prev = landed.user_reg_prev(spark, tables_dir).where(F.col("os").isNotNull() & F.col("uid").isNotNull())
    ev = _all_events(spark, tables_dir).where(
        F.col("game_name").isNotNull() & F.col("os").isNotNull() & F.col("uid").isNotNull()
    )
    firsts = ev.groupBy(*KEY).agg(F.min("reg_date").alias("reg_date"))
    return firsts.join(prev.select(*KEY).distinct(), KEY, "left_anti")


def _member_offsets(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Members, and each day offset (login day - reg_date) on which a member's (game, uid) logged in."""
    members = cohort_members(spark, tables_dir)
    act = _active_days(spark, tables_dir)
    hits = members.join(act, ["game_name", "uid"]).select(
        *KEY, "reg_date", F.datediff("local_day", "reg_date").alias("offset")
    )
    return members, hits


def retention_cohorts(spark: SparkSession, tables_dir: str, last: dt.date = WINDOW_LAST) -> DataFrame:
    """Day 1, 3 and 7 retention per game, os and registration day."""
    members, hits = _member_offsets(spark, tables_dir)
    flags = hits.where(F.col("offset").isin(1, 3, 7)).groupBy(*KEY, "reg_date").agg(
        *[F.max(F.col("offset") == n).alias(f"hit{n}") for n in (1, 3, 7)]
    )
    joined = members.join(flags, [*KEY, "reg_date"], "left")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for n in (1, 3, 7):
        aggs.append(F.count_if(F.coalesce(F.col(f"hit{n}"), F.lit(False))).alias(f"raw{n}"))
    out = joined.groupBy("game_name", "os", "reg_date").agg(*aggs)
    return out.select(
        "game_name",
        "os",
        "reg_date",
        "cohort_size",
        *[
            F.when(F.date_add("reg_date", n) <= F.lit(last), F.col(f"raw{n}")).alias(f"d{n}")
            for n in (1, 3, 7)
        ],
    )


def retention_curve(spark: SparkSession, tables_dir: str, last: dt.date = WINDOW_LAST, max_n: int = 27) -> DataFrame:
    """Day-n retention per game for n = 0..``max_n``, pooling every cohort day."""
    members, hits = _member_offsets(spark, tables_dir)
    retained = (
        hits.where(F.col("offset").between(0, max_n) & (F.date_add("reg_date", F.col("offset")) <= F.lit(last)))
        .select(*KEY, F.col("offset").alias("n"))
        .distinct()
        .groupBy("game_name", "n")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    cohort = (
        members.select("game_name", F.explode(F.sequence(F.lit(0), F.lit(max_n))).alias("n"), "reg_date")
        .where(F.date_add("reg_date", F.col("n")) <= F.lit(last))
        .groupBy("game_name", "n")
        .agg(F.count(F.lit(1)).alias("cohort"))
    )
    grid = members.select("game_name").distinct().select("game_name", F.explode(F.sequence(F.lit(0), F.lit(max_n))).alias("n"))
    zero = F.lit(0).cast("long")
    return (
        grid.join(cohort, ["game_name", "n"], "left")
        .join(retained, ["game_name", "n"], "left")
        .select(
            "game_name",
            F.col("n").cast("int").alias("n"),
            F.coalesce("cohort", zero).alias("cohort"),
            F.coalesce("retained", zero).alias("retained"),
        )
        .withColumn("rate", F.when(F.col("cohort") != 0, F.col("retained") / F.col("cohort")))
    )


def _registered_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (game, uid) with a usable uid in the stored snapshot or the log, with the earliest day."""
    prev = landed.user_reg_prev(spark, tables_dir).select("game_name", "uid", "reg_date")
    ev = _all_events(spark, tables_dir).select("game_name", "uid", "reg_date")
    return (
        prev.unionByName(ev)
        .where(F.col("uid").isNotNull() & F.col("game_name").isNotNull())
        .groupBy("game_name", "uid")
        .agg(F.min("reg_date").alias("reg_date"))
    )


def churned_users(
    spark: SparkSession, tables_dir: str, quiet_first: dt.date = dt.date(2025, 3, 22), quiet_last: dt.date = WINDOW_LAST
) -> DataFrame:
    """Registered players without a login in the last seven window days."""
    players = _registered_players(spark, tables_dir)
    act = _active_days(spark, tables_dir)
    per_player = act.groupBy("game_name", "uid").agg(
        F.max("local_day").alias("last_login_day"),
        F.max(F.col("local_day").between(F.lit(quiet_first), F.lit(quiet_last))).alias("recent"),
    )
    return (
        players.join(per_player, ["game_name", "uid"], "left")
        .where(~F.coalesce(F.col("recent"), F.lit(False)))
        .select("game_name", "uid", "reg_date", "last_login_day")
    )


def new_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registration keys and unusable events per game, os and local day of the window."""
    prev = landed.user_reg_prev(spark, tables_dir).where(F.col("os").isNotNull() & F.col("uid").isNotNull())
    ev = _events(spark, tables_dir)
    keyed = _all_events(spark, tables_dir).where(F.col("os").isNotNull() & F.col("uid").isNotNull())
    firsts = (
        keyed.groupBy(*KEY)
        .agg(F.min("reg_date").alias("local_day"))
        .where(F.col("local_day").between(F.lit(WINDOW_FIRST), F.lit(WINDOW_LAST)))
    )
    new = (
        firsts.join(prev.select(*KEY).distinct(), KEY, "left_anti")
        .groupBy("game_name", "os", "local_day")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    loose = (
        ev.where(F.col("os").isNull() | F.col("uid").isNull())
        .groupBy(F.col("game_name").alias("l_game"), F.col("os").alias("l_os"), F.col("reg_date").alias("l_day"))
        .agg(F.count(F.lit(1)).alias("null_key_events"))
    )
    cond = (
        (F.col("game_name") == F.col("l_game"))
        & F.col("os").eqNullSafe(F.col("l_os"))
        & (F.col("local_day") == F.col("l_day"))
    )
    zero = F.lit(0).cast("long")
    return new.join(loose, cond, "full").select(
        F.coalesce(F.col("game_name"), F.col("l_game")).alias("game_name"),
        F.when(F.col("game_name").isNotNull(), F.col("os")).otherwise(F.col("l_os")).alias("os"),
        F.coalesce(F.col("local_day"), F.col("l_day")).alias("local_day"),
        F.coalesce(F.col("new_keys"), zero).alias("new_keys"),
        F.coalesce(F.col("null_key_events"), zero).alias("null_key_events"),
    )


def multi_os_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players registered on both gp and ios in one game, with the first day on each."""
    prev = landed.user_reg_prev(spark, tables_dir).select(*KEY, "reg_date")
    ev = _all_events(spark, tables_dir).select(*KEY, "reg_date")
    keys = prev.unionByName(ev).where(
        F.col("game_name").isNotNull() & F.col("os").isin("gp", "ios") & F.col("uid").isNotNull()
    )
    per = keys.groupBy("game_name", "uid").agg(
        F.min(F.when(F.col("os") == "gp", F.col("reg_date"))).alias("gp_reg_date"),
        F.min(F.when(F.col("os") == "ios", F.col("reg_date"))).alias("ios_reg_date"),
    )
    return per.where(F.col("gp_reg_date").isNotNull() & F.col("ios_reg_date").isNotNull())


def unregistered_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins by players not registered in that game by the login's day."""
    per_day = _logins(spark, tables_dir).groupBy("game_name", "uid", "local_day").agg(F.count(F.lit(1)).alias("rows"))
    prev = landed.user_reg_prev(spark, tables_dir).where(F.col("uid").isNotNull()).select(
        "game_name", "uid", F.lit(None).cast("date").alias("since"), F.lit(True).alias("stored")
    )
    ev = _all_events(spark, tables_dir).where(F.col("uid").isNotNull()).select(
        "game_name", "uid", F.col("reg_date").alias("since"), F.lit(False).alias("stored")
    )
    since = prev.unionByName(ev).groupBy("game_name", "uid").agg(
        F.min("since").alias("since"), F.max("stored").alias("stored")
    )
    registered = F.coalesce(F.col("stored"), F.lit(False)) | (F.col("since") <= F.col("local_day"))
    joined = per_day.join(since, ["game_name", "uid"], "left").where(~F.coalesce(registered, F.lit(False)))
    return joined.groupBy("game_name", "local_day").agg(
        F.sum("rows").cast("long").alias("login_rows"), F.count(F.lit(1)).alias("users")
    )


# ---- end-of-window bitmaps ---------------------------------------------------------


def end_of_window_bitmaps(spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST) -> DataFrame:
    """The bitmap rows of the last window day, computed without writing the daily partitions."""
    prev_snapshot = landed.user_reg_prev(spark, tables_dir)
    seeds = seed_rows(prev_snapshot, _events(spark, tables_dir, first, last), first, last)
    active = _logins(spark, tables_dir).where(F.col("local_day").between(F.lit(first), F.lit(last)))
    prev_bitmaps = landed.user_bitmap_prev(spark, tables_dir)
    prev_bitmaps = prev_bitmaps.where(F.col("dtstatdate") == F.date_sub(F.lit(first), 1))
    return activity_range(prev_bitmaps, seeds, active, first, last, last_day_only=True)


def active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days, longest run and current run of every end-of-window bitmap."""
    bm = end_of_window_bitmaps(spark, tables_dir).select("reg_date", "game_name", "os", "uid", "bitmap").distinct()
    return bm.select(
        "reg_date",
        "game_name",
        "os",
        "uid",
        F.length("bitmap").cast("int").alias("bitmap_length"),
        active_days("bitmap").alias("active_days"),
        longest_streak("bitmap").alias("longest_streak"),
        current_streak("bitmap").alias("current_streak"),
    )


def active_from_bitmap(spark: SparkSession, tables_dir: str, first: dt.date = WINDOW_FIRST, last: dt.date = WINDOW_LAST) -> DataFrame:
    """Registered active players per game, os and window day, read from the end-of-window bitmaps."""
    width = (last - first).days + 1
    bm = end_of_window_bitmaps(spark, tables_dir, first, last)
    tail = F.split(F.substring(F.col("bitmap"), -width, width), "")
    chars = bm.select("game_name", "os", "uid", F.posexplode(F.reverse(tail)).alias("back", "ch"))
    active = chars.where((F.col("ch") == "1") & F.col("uid").isNotNull()).select(
        "game_name", "os", F.date_sub(F.lit(last), F.col("back")).alias("day"), "uid"
    )
    return active.distinct().groupBy("game_name", "os", "day").agg(F.count(F.lit(1)).alias("active_keys"))


# ---- stored state checks ------------------------------------------------------------


def bitmap_state_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every faulty stored bitmap row, with each problem; the rows go to quarantine, where the next daily run leaves them."""
    wh = new_warehouse(spark, "bitmap-validation")
    quarantine_bitmaps(wh, landed.user_bitmap_prev(spark, tables_dir), landed.user_reg_prev(spark, tables_dir))
    return wh.quarantine.read().select("game_name", "os", "uid", "reg_date", "bitmap", F.explode("problems").alias("problem"))


def snapshot_bitmap_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game: stored rows and keys of snapshot and bitmaps, and keys on one side only."""
    snap = landed.user_reg_prev(spark, tables_dir)
    bm = landed.user_bitmap_prev(spark, tables_dir)
    k = ["game_name", "os", "uid"]
    s_keys = snap.groupBy(*k).agg(F.count(F.lit(1)).alias("s_rows"))
    b_keys = bm.groupBy(*k).agg(F.count(F.lit(1)).alias("b_rows"))
    cond = (
        s_keys["game_name"].eqNullSafe(b_keys["game_name"])
        & s_keys["os"].eqNullSafe(b_keys["os"])
        & s_keys["uid"].eqNullSafe(b_keys["uid"])
    )
    both = s_keys.join(b_keys, cond, "full").select(
        F.coalesce(s_keys["game_name"], b_keys["game_name"]).alias("game_name"), "s_rows", "b_rows"
    )
    return both.groupBy("game_name").agg(
        F.coalesce(F.sum("s_rows"), F.lit(0)).cast("long").alias("snapshot_rows"),
        F.count("s_rows").alias("snapshot_keys"),
        F.coalesce(F.sum("b_rows"), F.lit(0)).cast("long").alias("bitmap_rows"),
        F.count("b_rows").alias("bitmap_keys"),
        F.count_if(F.col("s_rows").isNotNull() & F.col("b_rows").isNull()).alias("missing_bitmap"),
        F.count_if(F.col("b_rows").isNotNull() & F.col("s_rows").isNull()).alias("missing_snapshot"),
    )


# ---- landed-log quality ----------------------------------------------------------------


def _quality(log: DataFrame, tz: str, extra: dict[str, F.Column]) -> DataFrame:
    """Per (game, local day): rows, repeats, invalid JSON, NULL uid and the ``extra`` counts.

    Equal rows collapse first, then days are counted from the per-row copies.
    """
    uid = json_scalar("data", "uid")
    flags = {
        "invalid_json": ~is_json_object("data"),
        "null_uid": uid.isNull(),
        **extra,
    }
    per_row = log.groupBy("time", "game_name", "data", "load_time").agg(F.count(F.lit(1)).alias("copies"))
    flagged = per_row.select(
        "game_name", local_day("time", tz).alias("local_day"), "copies", *[v.alias(k) for k, v in flags.items()]
    )

    def weighted(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0)).cast("long").alias(flag)

    return flagged.groupBy("game_name", "local_day").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        *[weighted(k) for k in flags],
    )


def _quarantine(spark: SparkSession, rows: DataFrame, label: str) -> str:
    path = f"{new_warehouse(spark, label).root}/quarantine"
    rows.write.mode("overwrite").parquet(path)
    return path


def register_log_quality(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily quality of registration events; rows without a usable uid or os are quarantined."""
    log = landed.register_log(spark, tables_dir)
    platform = json_scalar("data", "platform")
    unknown_os = ~F.coalesce(platform.isin("android", "ios"), F.lit(False))
    _quarantine(spark, log.where(json_scalar("data", "uid").isNull() | unknown_os), "register-quarantine")
    return _quality(log, tz, {"unknown_os": unknown_os})


def login_log_quality(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily quality of login events; rows without a usable uid are quarantined."""
    log = landed.login_log(spark, tables_dir)
    uid = json_scalar("data", "uid")
    padded = F.coalesce(uid.rlike(r"^\s|\s$"), F.lit(False))
    _quarantine(spark, log.where(uid.isNull()), "login-quarantine")
    return _quality(log, tz, {"padded_uid": padded})


def login_log_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One login row per distinct (time, game, data), keeping its first landing time; written as a table."""
    log = landed.login_log(spark, tables_dir)
    deduped = log.groupBy("time", "game_name", "data").agg(F.min("load_time").alias("load_time"))
    path = f"{new_warehouse(spark, 'login-dedupe').root}/login_log_dedupe"
    deduped.write.mode("overwrite").parquet(path)
    return spark.read.schema(log.schema).parquet(path)


def late_event_days(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local days whose events landed after the day closed, and the first day to re-run from."""

    def late(log: DataFrame, source: str) -> DataFrame:
        day = local_day("time", tz)
        # The instant the local day closes: the next local midnight, in UTC.
        close = F.to_utc_timestamp(F.timestamp_seconds((F.unix_date(F.date_add(day, 1))).cast("long") * 86400), tz)
        rows = log.select("game_name", day.alias("local_day"), "load_time", close.alias("close"))
        return (
            rows.where(F.col("load_time") >= F.col("close"))
            .groupBy("game_name", "local_day")
            .agg(
                F.count(F.lit(1)).alias("late_rows"),
                (F.max(F.unix_micros("load_time") - F.unix_micros("close")) / F.lit(3.6e9)).alias("max_delay_hours"),
            )
            .withColumn("source", F.lit(source))
        )

    both = late(landed.register_log(spark, tables_dir), "register").unionByName(
        late(landed.login_log(spark, tables_dir), "login")
    )
    first = F.min("local_day").over(Window.partitionBy("source", "game_name"))
    return both.select("source", "game_name", "local_day", "late_rows", "max_delay_hours", first.alias("rerun_from"))


def bitmap_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bitmaps whose history restarted after a missed day.

    A bitmap shorter than its age (days from reg_date to the stored day, plus one) lost
    its earlier characters when a daily run found no previous day.  restart_day is the
    first day the stored characters cover; missing_days is how many days were lost.
    Rows are counted per game, os and restart day, to plan a repair rebuild.
    """
    bm = landed.user_bitmap_prev(spark, tables_dir)
    age = F.datediff("dtstatdate", "reg_date") + 1
    short = bm.where(F.length("bitmap") < age).select(
        "game_name",
        "os",
        F.date_sub("dtstatdate", F.length("bitmap") - 1).alias("restart_day"),
        (age - F.length("bitmap")).alias("missing_days"),
    )
    return short.groupBy("game_name", "os", "restart_day").agg(
        F.count(F.lit(1)).alias("rows"), F.max("missing_days").cast("int").alias("max_missing_days")
    )
