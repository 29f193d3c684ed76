"""The ads chain: landed insights and CSV exports to string staging rows, then the typed fact.

Staging keeps every value as text, exactly as the source gave it, with a derived ``os``
and ``install``.  The fact types the metrics as decimal(38,9) and tags each row with the
game parsed from its campaign name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.metrics import attributed_installs, blank_to_decimal, missing_required_count
from dayloom.functions.names import game_from_campaign, has_campaign_os, os_from_ad_name, os_from_campaign
from dayloom.sources import csv_export as cx
from dayloom.sources.schemas import METRIC_COLUMNS, STAGING_COLUMNS

_COPIED_TEXT = [
    "campaign_name",
    "adset_name",
    "age",
    "gender",
    "date_start",
    "date_stop",
    "spend",
    "impressions",
    "reach",
    "clicks",
]


def listed_pairs(insights: DataFrame, ad_list: DataFrame) -> DataFrame:
    """Each insight row paired with every ad list row of exactly equal ``ad_name``.

    The setting comes from the list row, never from the insight row; ads missing from
    the list drop out, and an ad listed twice pairs twice.  The list is the small side:
    Spark broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    listed = ad_list.select("ad_name", "attribution_setting")
    return insights.drop("attribution_setting").join(listed, "ad_name", "inner")


def staging_rows(pairs: DataFrame) -> DataFrame:
    """Flatten listed insight pairs into the 13 staging columns (before de-duplication).

    ``imp_date`` is the row's own day (date_start); copied values turn NULL into ''.
    """
    return pairs.select(
        F.col("date_start").alias("imp_date"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in _COPIED_TEXT],
        os_from_campaign("campaign_name").alias("os"),
        attributed_installs("actions", "attribution_setting").alias("install"),
    ).select(*STAGING_COLUMNS)


def ingest(insights: DataFrame, ad_list: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Staging rows of the daily ingest for each day in ``first``..``last`` (all days if None).

    A day's rows are the insight rows with date_start = date_stop = that day; rows are
    distinct per day (the day is one of the 13 columns).
    """
    ins = insights.where(F.col("date_start") == F.col("date_stop"))
    if first is not None:
        ins = ins.where(F.col("date_start") >= F.lit(first.isoformat()))
    if last is not None:
        ins = ins.where(F.col("date_start") <= F.lit(last.isoformat()))
    return staging_rows(listed_pairs(ins, ad_list)).distinct()


def cost_fact(staging: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Typed fact rows, one per staging row (repeats stay repeated).

    Metric text '' becomes 0, NULL stays NULL, and any other non-number fails the job.
    """
    return staging.select(
        F.to_date("imp_date").alias("dtstatdate"),
        "campaign_name",
        game_from_campaign("campaign_name", aliases).alias("game_name"),
        "os",
        "age",
        "gender",
        *[blank_to_decimal(c).alias(c) for c in METRIC_COLUMNS],
    )


def export_rows(lines: DataFrame, keep_file: bool = False) -> DataFrame:
    """Staging rows from CSV export lines, one per record: nine columns picked by header name.

    The ad name fills campaign_name and adset_name, the report start fills imp_date and
    date_start, clicks is '', os is the word after the ad name's first '- '.  Values stay
    text; blank cells become NULL.  Nothing is de-duplicated.  ``keep_file`` adds the
    source file name as a last column.
    """
    parsed = cx.parse_exports(lines)
    name = cx.blank_to_null(cx.field(cx.AD_NAME))
    start = cx.blank_to_null(cx.field(cx.REPORT_START))
    return parsed.select(
        start.alias("imp_date"),
        name.alias("campaign_name"),
        name.alias("adset_name"),
        os_from_ad_name(name).alias("os"),
        cx.blank_to_null(cx.field(cx.AGE)).alias("age"),
        cx.blank_to_null(cx.field(cx.GENDER)).alias("gender"),
        start.alias("date_start"),
        cx.blank_to_null(cx.field(cx.REPORT_END)).alias("date_stop"),
        cx.blank_to_null(cx.field(cx.SPEND)).alias("spend"),
        cx.blank_to_null(cx.field(cx.IMPRESSIONS)).alias("impressions"),
        cx.blank_to_null(cx.field(cx.REACH)).alias("reach"),
        F.lit("").alias("clicks"),
        cx.blank_to_null(cx.field(cx.INSTALLS)).alias("install"),
        *(["file_name"] if keep_file else []),
    )


def export_file_rows(exports: DataFrame) -> DataFrame:
    """Staging rows from export files read with their header (see ``read_export_csv``).

    The same mapping as ``export_rows``; a column the files lack gives NULL.
    """
    have = set(exports.columns)

    def cell(name: str):
        return cx.blank_to_null(F.col(f"`{name}`")) if name in have else F.lit(None).cast("string")

    name = cell(cx.AD_NAME)
    start = cell(cx.REPORT_START)
    return exports.select(
        start.alias("imp_date"),
        name.alias("campaign_name"),
        name.alias("adset_name"),
        os_from_ad_name(name).alias("os"),
        cell(cx.AGE).alias("age"),
        cell(cx.GENDER).alias("gender"),
        start.alias("date_start"),
        cell(cx.REPORT_END).alias("date_stop"),
        cell(cx.SPEND).alias("spend"),
        cell(cx.IMPRESSIONS).alias("impressions"),
        cell(cx.REACH).alias("reach"),
        F.lit("").alias("clicks"),
        cell(cx.INSTALLS).alias("install"),
    )


def rejected_rows(pairs: DataFrame) -> DataFrame:
    """Listed insight pairs a strict ingest rejects, with the reason.

    'no_os': the campaign name lacks a leading word followed by '-'.  'no_count': the
    first install action lacks the count the listed setting requires.  A pair can give
    both reasons.
    """
    reasons = F.array_compact(
        F.array(
            F.when(~has_campaign_os("campaign_name"), F.lit("no_os")),
            F.when(F.coalesce(missing_required_count("actions", "attribution_setting"), F.lit(False)), F.lit("no_count")),
        )
    )
    return pairs.select(
        "ad_name", "date_start", "age", "gender", "attribution_setting", F.explode(reasons).alias("reason")
    ).distinct()


def replace_staging_days(staging: DataFrame, new_rows: DataFrame, insights: DataFrame) -> DataFrame:
    """Staging rows of days without insights, plus all the new rows.

    A day whose ads are all unlisted is replaced too, as the range load does.

    The covered days are a small set (one row per day); the anti join against it is
    broadcast by size like any small dimension.
    """
    covered = insights.where("date_start = date_stop").select(F.col("date_start").alias("imp_date")).distinct()
    kept = staging.join(covered, "imp_date", "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(new_rows.select(*STAGING_COLUMNS))
