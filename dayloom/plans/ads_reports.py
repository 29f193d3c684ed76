"""Reports over the ads chain: performance of the typed fact and data-quality checks.

All are single Spark jobs over the landed tables (or the fact they define), built from
grouped aggregates and joins against small dimension-like sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ
from dayloom.functions.metrics import blank_to_decimal, first_install_action, is_decimal_text
from dayloom.functions.names import (
    AD_NAME_OS_PATTERN,
    game_from_campaign,
    has_campaign_game,
    has_campaign_os,
    os_from_campaign,
)
from dayloom.operators.ads import ingest, listed_pairs, rejected_rows, replace_staging_days
from dayloom.operators.events import parse_register_events
from dayloom.operators.snapshot import KEY
from dayloom.plans.ads_queries import fact_with_insights
from dayloom.plans.user_queries import WINDOW_FIRST, WINDOW_LAST
from dayloom.sources import csv_export as cx
from dayloom.sources import landed
from dayloom.sources.schemas import STAGING_COLUMNS


def _ratio(num: str, den: str) -> F.Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    d = F.col(den)
    return F.when(d != 0, F.col(num).cast("double") / d.cast("double"))


def _zero_dec() -> F.Column:
    return F.lit(0).cast("decimal(38,9)")


# ---- performance of the typed fact ------------------------------------------------


def cost_install_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, installs, impressions, clicks and cost per install per day, game and os."""
    fact = fact_with_insights(spark, tables_dir)
    return (
        fact.groupBy("dtstatdate", "game_name", "os")
        .agg(
            F.sum("spend").alias("spend"),
            F.sum("install").alias("installs"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
        )
        .withColumn("cpi", _ratio("spend", "installs"))
    )


def campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period totals per campaign with click-through rate and cost per install."""
    fact = fact_with_insights(spark, tables_dir)
    return fact.groupBy("campaign_name").agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("install").alias("installs"),
        F.min("dtstatdate").alias("first_day"),
        F.max("dtstatdate").alias("last_day"),
    ).select(
        "campaign_name",
        "spend",
        "impressions",
        "clicks",
        "installs",
        _ratio("clicks", "impressions").alias("ctr"),
        _ratio("spend", "installs").alias("cpi"),
        "first_day",
        "last_day",
    )


def demographic_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and installs per game, age and gender with the segment's share of game spend.

    The share's window runs over the aggregated segments (a handful per game), never
    over fact rows.
    """
    fact = fact_with_insights(spark, tables_dir)
    seg = fact.groupBy("game_name", "age", "gender").agg(
        F.coalesce(F.sum("spend"), _zero_dec()).alias("spend"),
        F.coalesce(F.sum("install"), _zero_dec()).alias("installs"),
    )
    total = F.sum("spend").over(Window.partitionBy("game_name"))
    return seg.withColumn(
        "spend_share", F.when(total != 0, F.col("spend").cast("double") / total.cast("double"))
    )


def top_campaigns_by_spend(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` campaigns by spend per day and game (ties to the smaller name)."""
    fact = fact_with_insights(spark, tables_dir).where(F.col("game_name").isNotNull())
    per = fact.groupBy("dtstatdate", "game_name", "campaign_name").agg(
        F.coalesce(F.sum("spend"), _zero_dec()).alias("spend")
    )
    order = Window.partitionBy("dtstatdate", "game_name").orderBy(F.col("spend").desc(), F.col("campaign_name").asc())
    return (
        per.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("dtstatdate", "game_name", "rank", "campaign_name", "spend")
    )


def new_keys_per_day(
    spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Distinct non-NULL (game, os, uid) absent from the stored snapshot, counted on the
    local day of their first registration event when that day is in ``first``..``last``."""
    prev = landed.user_reg_prev(spark, tables_dir).where(F.col("uid").isNotNull() & F.col("os").isNotNull())
    events = parse_register_events(landed.register_log(spark, tables_dir), tz)
    firsts = (
        events.where(F.col("uid").isNotNull() & F.col("os").isNotNull() & F.col("game_name").isNotNull())
        .groupBy(*KEY)
        .agg(F.min("local_day").alias("day"))
        .where(F.col("day").between(F.lit(first), F.lit(last)))
    )
    new = firsts.join(prev.select(*KEY), KEY, "left_anti")
    return new.groupBy("day", "game_name", "os").agg(F.count(F.lit(1)).alias("new_keys"))


def acquisition_vs_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad spend and installs beside new registrations per day, game and os."""
    fact = fact_with_insights(spark, tables_dir).where(
        F.col("dtstatdate").between(F.lit(WINDOW_FIRST), F.lit(WINDOW_LAST))
        & F.col("game_name").isNotNull()
        & F.col("os").isNotNull()
    )
    ads = fact.groupBy(F.col("dtstatdate").alias("day"), "game_name", "os").agg(
        F.coalesce(F.sum("spend"), _zero_dec()).alias("spend"),
        F.coalesce(F.sum("install"), _zero_dec()).alias("installs"),
    )
    users = new_keys_per_day(spark, tables_dir, WINDOW_FIRST, WINDOW_LAST)
    both = ads.join(users, ["day", "game_name", "os"], "full")
    spend = F.coalesce(F.col("spend"), _zero_dec())
    installs = F.coalesce(F.col("installs"), _zero_dec())
    new_keys = F.coalesce(F.col("new_keys"), F.lit(0).cast("long"))
    return both.select(
        "day",
        "game_name",
        "os",
        spend.alias("spend"),
        installs.alias("installs"),
        new_keys.alias("new_keys"),
        F.when(new_keys != 0, spend.cast("double") / new_keys.cast("double")).alias("cpr"),
        (installs - new_keys).cast("decimal(38,9)").alias("install_gap"),
    )


def adset_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, spend, installs and loaded days per campaign and ad set over all staging days."""
    new_rows = ingest(landed.ad_insights(spark, tables_dir), landed.ad_list(spark, tables_dir))
    staging = replace_staging_days(landed.ads_staging(spark, tables_dir), new_rows, landed.ad_insights(spark, tables_dir))
    return staging.groupBy("campaign_name", "adset_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(blank_to_decimal("spend")), _zero_dec()).alias("spend"),
        F.coalesce(F.sum(blank_to_decimal("install")), _zero_dec()).alias("installs"),
        F.count_distinct("imp_date").alias("days"),
    )


def spend_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row spend per game.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation before
    the shuffle); it returns observed values with rank error about ``n / accuracy``.
    """
    ins = landed.ad_insights(spark, tables_dir)
    vals = ins.select(
        game_from_campaign("campaign_name").alias("game_name"),
        F.nullif(F.col("spend"), F.lit("")).cast("decimal(38,9)").cast("double").alias("v"),
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return vals.groupBy("game_name").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "game_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "n"
    )


# ---- catalog and staging checks ---------------------------------------------------


def attribution_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed insight rows a strict ingest would reject, with the reason."""
    pairs = listed_pairs(landed.ad_insights(spark, tables_dir), landed.ad_list(spark, tables_dir))
    return rejected_rows(pairs)


def campaign_game_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign name in insights or staging with the os and game the jobs derive."""
    names = (
        landed.ad_insights(spark, tables_dir)
        .select("campaign_name")
        .unionByName(landed.ads_staging(spark, tables_dir).select("campaign_name"))
        .where(F.col("campaign_name").isNotNull())
        .distinct()
    )
    return names.select(
        "campaign_name",
        os_from_campaign("campaign_name").alias("os"),
        game_from_campaign("campaign_name").alias("game_name"),
    )


def ad_catalog_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads listed more than once, and whether their listings disagree on the setting."""
    lst = landed.ad_list(spark, tables_dir)
    setting = F.col("attribution_setting")
    per = lst.groupBy("ad_name").agg(
        F.count(F.lit(1)).alias("listings"),
        (F.count_distinct(setting) + F.max(F.when(setting.isNull(), 1).otherwise(0))).cast("long").alias("settings"),
    )
    return per.where(F.col("listings") > 1).withColumn("conflict", F.col("settings") > 1)


def unlisted_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads with insights but no ad list row: their rows, spend and day span."""
    ins = landed.ad_insights(spark, tables_dir)
    names = landed.ad_list(spark, tables_dir).select("ad_name").distinct()
    missing = ins.join(names, "ad_name", "left_anti")
    return missing.groupBy("ad_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.coalesce(blank_to_decimal("spend"), _zero_dec())), _zero_dec()).alias("spend_total"),
        F.min("date_start").alias("first_day"),
        F.max("date_start").alias("last_day"),
    )


def staging_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging rows stored more than once, with their number of copies (NULL equals NULL)."""
    st = landed.ads_staging(spark, tables_dir)
    return (
        st.groupBy(*STAGING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def staging_day_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging day: rows, distinct rows, spend and install totals and NULL installs.

    Distinct rows are counted in two grouping steps (rows, then days), so equal rows
    collapse before anything is counted per day.
    """
    st = landed.ads_staging(spark, tables_dir)
    total = lambda c: F.sum(blank_to_decimal(c)).cast("decimal(38,9)")
    per_row = st.groupBy(*STAGING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), total("spend").alias("spend_sum"), total("install").alias("install_sum")
    )
    return per_row.groupBy("imp_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum("spend_sum").cast("decimal(38,9)").alias("spend_total"),
        F.sum("install_sum").cast("decimal(38,9)").alias("install_total"),
        F.sum(F.when(F.col("install").isNull(), F.col("copies")).otherwise(0)).cast("long").alias("null_installs"),
    )


def spend_by_attribution_setting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per listed attribution setting, and the part counted twice by repeated listings."""
    lst = landed.ad_list(spark, tables_dir)
    listings = lst.groupBy("ad_name").agg(F.count(F.lit(1)).alias("listings"))
    lst = lst.join(listings, "ad_name")
    pairs = landed.ad_insights(spark, tables_dir).drop("attribution_setting").join(
        lst.select("ad_name", "attribution_setting", "listings"), "ad_name"
    )
    spend = F.coalesce(blank_to_decimal("spend"), _zero_dec())
    return pairs.groupBy("attribution_setting").agg(
        F.count_distinct("ad_name").alias("ads"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum(spend).cast("decimal(38,9)").alias("spend_total"),
        F.sum(F.when(F.col("listings") > 1, spend).otherwise(_zero_dec())).cast("decimal(38,9)").alias(
            "double_counted_spend"
        ),
    )


# ---- landed-data quality ----------------------------------------------------------


def insights_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insight day: repeats, rows without an install action, bad metrics, names without os or game."""
    ins = landed.ad_insights(spark, tables_dir)
    metrics = ["spend", "impressions", "reach", "clicks"]
    bad = None
    for m in metrics:
        c = F.col(m)
        this = c.isNotNull() & (c != "") & ~is_decimal_text(c)
        bad = this if bad is None else bad | this
    flagged = ins.select(
        "*",
        first_install_action("actions").isNull().alias("no_action"),
        bad.alias("bad_metric"),
        (~has_campaign_os("campaign_name")).alias("no_os"),
        (~has_campaign_game("campaign_name")).alias("no_game"),
    )
    # Equal rows collapse first (actions included), then days are counted.
    cols = ins.columns
    per_row = flagged.groupBy(*cols, "no_action", "bad_metric", "no_os", "no_game").agg(
        F.count(F.lit(1)).alias("copies")
    )

    def weighted(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(0)).cast("long")

    return per_row.groupBy("date_start").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        weighted("no_action").alias("no_install_action"),
        weighted("bad_metric").alias("bad_metric"),
        weighted("no_os").alias("no_os"),
        weighted("no_game").alias("no_game"),
    )


def export_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: data lines, lines with the wrong field count, missing headers,
    ad names without an os word and blank install cells."""
    lines = landed.ad_export_lines(spark, tables_dir)
    headers = lines.where(F.col("line_no") == 1).select("file_name", cx.split_fields("line").alias("header"))
    data = lines.where(F.col("line_no") > 1).select("file_name", cx.split_fields("line").alias("fields"))
    files = lines.select("file_name").distinct()
    joined = data.join(headers, "file_name", "left")
    name = cx.field(cx.AD_NAME)
    installs_pos = F.array_position(F.col("header"), F.lit(cx.INSTALLS))
    blank_install = (installs_pos > 0) & (F.coalesce(cx.field(cx.INSTALLS), F.lit("")) == "")
    per_file = joined.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.size("fields") != F.coalesce(F.size("header"), F.lit(-1))).alias("bad_field_count"),
        F.count_if(~F.coalesce(name.rlike(AD_NAME_OS_PATTERN), F.lit(False))).alias("no_os"),
        F.count_if(blank_install).alias("blank_installs"),
    )
    required = F.array(*[F.lit(h) for h in cx.REQUIRED_HEADERS])
    missing = headers.select(
        "file_name",
        F.size(F.filter(required, lambda h: ~F.array_contains(F.col("header"), h))).cast("long").alias("missing_columns"),
    )
    zero = F.lit(0).cast("long")
    return (
        files.join(per_file, "file_name", "left")
        .join(missing, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("data_lines", zero).alias("data_lines"),
            F.coalesce("bad_field_count", zero).alias("bad_field_count"),
            F.coalesce("missing_columns", F.lit(len(cx.REQUIRED_HEADERS)).cast("long")).alias("missing_columns"),
            F.coalesce("no_os", zero).alias("no_os"),
            F.coalesce("blank_installs", zero).alias("blank_installs"),
        )
    )


def export_api_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days covered by both CSV exports and landed insights."""
    parsed = cx.parse_exports(landed.ad_export_lines(spark, tables_dir))
    exports = parsed.groupBy(cx.field(cx.REPORT_START).alias("value")).agg(F.count(F.lit(1)).alias("export_rows"))
    insights = (
        landed.ad_insights(spark, tables_dir)
        .groupBy(F.col("date_start").alias("value"))
        .agg(F.count(F.lit(1)).alias("insight_rows"))
    )
    return exports.join(insights, "value").select(
        F.to_date("value").alias("day"), "export_rows", "insight_rows"
    )


def install_to_active_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window day, game and os: ad installs, new registrations and how many of those
    new players were active one and seven days later.

    Joins the acquisition side (fact installs beside new registration keys) with the
    retention cohorts of the same registration day; day-N counts are NULL when day N is
    after the window.
    """
    from dayloom.plans.user_reports import retention_cohorts

    acq = acquisition_vs_registration(spark, tables_dir).select("day", "game_name", "os", "installs", "new_keys")
    cohorts = retention_cohorts(spark, tables_dir).select(
        F.col("reg_date").alias("day"), "game_name", "os", F.col("d1").alias("active_d1"), F.col("d7").alias("active_d7")
    )
    joined = acq.join(cohorts, ["day", "game_name", "os"], "left")
    return joined.select(
        "day",
        "game_name",
        "os",
        "installs",
        "new_keys",
        F.when(F.date_add("day", 1) <= F.lit(WINDOW_LAST), F.coalesce("active_d1", F.lit(0).cast("long"))).alias(
            "active_d1"
        ),
        F.when(F.date_add("day", 7) <= F.lit(WINDOW_LAST), F.coalesce("active_d7", F.lit(0).cast("long"))).alias(
            "active_d7"
        ),
    )


def cost_per_retained_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window day, game and os: ad spend divided by the day's new players active seven days later.

    Only registrations make players: an install without one adds none, but its spend counts.
    ``retained`` is NULL where the seventh day is after the window.
    """
    from dayloom.plans.user_reports import retention_cohorts

    spent = acquisition_vs_registration(spark, tables_dir).select("day", "game_name", "os", "spend", "new_keys")
    cohorts = retention_cohorts(spark, tables_dir).select(F.col("reg_date").alias("day"), "game_name", "os", "d7")
    retained = F.when(F.date_add("day", 7) <= F.lit(WINDOW_LAST), F.coalesce("d7", F.lit(0).cast("long")))
    joined = spent.join(cohorts, ["day", "game_name", "os"], "left").withColumn("retained", retained)
    return joined.select(
        "day", "game_name", "os", "spend", "new_keys", "retained", _ratio("spend", "retained").alias("cost_per_retained")
    )
