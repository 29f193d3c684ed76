"""The end-to-end daily run over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayloom.plans.daily import DailyInputs, run_daily
from dayloom.plans.user_queries import new_warehouse
from dayloom.sources import landed

RUN_DATE = "20250301"


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four daily jobs for the first window day, over a warehouse holding the staging history."""
    wh = new_warehouse(spark, "daily-run")
    wh.staging.import_state(landed.ads_staging(spark, tables_dir))
    inputs = DailyInputs(
        ad_insights=landed.ad_insights(spark, tables_dir),
        ad_list=landed.ad_list(spark, tables_dir),
        register_log=landed.register_log(spark, tables_dir),
        login_log=landed.login_log(spark, tables_dir),
        previous_snapshot=landed.user_reg_prev(spark, tables_dir),
        previous_bitmaps=landed.user_bitmap_prev(spark, tables_dir),
    )
    return run_daily(wh, inputs, RUN_DATE)
