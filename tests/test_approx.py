"""Approximate reports stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from dayloom.plans import ads_reports, user_reports


def test_approx_daily_active_within_5_percent(spark, tables_odd):
    approx = {(r.game_name, r.local_day): r.active_users_approx for r in user_reports.approx_daily_active(spark, tables_odd).collect()}
    exact = {(r.game_name, r.local_day): r.active_users for r in user_reports.daily_active_users(spark, tables_odd).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_heavy_hitters_bounds(spark, tables_odd):
    summary = user_reports.user_activity_summary(spark, tables_odd)
    totals = {r[0]: r[1] for r in summary.groupBy("game_name").agg(F.sum("login_rows")).collect()}
    counts = {(r.game_name, r.uid): r.login_rows for r in summary.collect()}
    reported = {(r.game_name, r.uid): r.logins_approx for r in user_reports.approx_heavy_login_uids(spark, tables_odd).collect()}
    for key, n in counts.items():
        total = totals[key[0]]
        if n >= 0.01 * total:
            assert key in reported
        if n < 0.005 * total:
            assert key not in reported
    for key, est in reported.items():
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def test_spend_quantiles_rank_error(spark, tables_odd):
    from dayloom.functions.names import game_from_campaign
    from dayloom.sources import landed

    ins = landed.ad_insights(spark, tables_odd)
    vals = ins.select(game_from_campaign("campaign_name").alias("g"), F.nullif("spend", F.lit("")).cast("double").alias("v"))
    by_game = {}
    for g, v in vals.where(F.col("v").isNotNull()).collect():
        by_game.setdefault(g, []).append(v)
    for r in ads_reports.spend_quantiles(spark, tables_odd).collect():
        xs = sorted(by_game[r.game_name])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = xs.index(got) + 1
            hi = n - xs[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
