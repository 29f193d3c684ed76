"""Readers of the landed tables in a tables folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.sources.schemas import LANDED


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(LANDED[name]).parquet(table_path(tables_dir, name))


def register_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "register_log")


def login_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "login_log")


def user_reg_prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "user_reg_prev")


def user_bitmap_prev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "user_bitmap_prev")


def ad_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "ad_list")


def ad_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "ad_insights")


def ads_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "ads_staging")


def ad_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "ad_export_lines")


def read_ad_insights_json(spark: SparkSession, path: str) -> DataFrame:
    """Ad insights landed as JSON lines (one record per ad, day, age and gender)."""
    from dayloom.sources.schemas import AD_INSIGHTS

    return spark.read.schema(AD_INSIGHTS).json(path)


def read_ad_list_json(spark: SparkSession, path: str) -> DataFrame:
    """The ad list landed as JSON lines of (ad_name, ad_id, attribution_setting)."""
    from dayloom.sources.schemas import AD_LIST

    return spark.read.schema(AD_LIST).json(path)


# Cell texts an ad-manager export uses for "no value", read as NULL.
EXPORT_NULL_TOKENS = ["", "N/A", "n/a"]


def read_export_csv(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    """CSV export files as they come from the ad manager: every column as text.

    Quotes are escaped by doubling; a partial schema would bind by position, so all
    columns are read and picked later by header name.  Cells equal to one of
    ``null_tokens`` become NULL.  Quoted cells may run over lines, so each file is read by
    one task; files too large for that can be landed as lines (``sources.csv_records``).
    """
    from pyspark.sql import functions as F

    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    tokens = EXPORT_NULL_TOKENS if null_tokens is None else null_tokens
    return df.select(
        *[F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )
