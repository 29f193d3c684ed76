"""One run date end to end: ad ingest, cost fact, registration snapshot, activity bitmap.

The four jobs run in dependency order and each replaces only its own day partition.  A
failure stops the run before the later jobs, so no table is built from a missing input.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.functions.events import DEFAULT_TZ
from dayloom.plans import ads_jobs
from dayloom.plans.user_jobs import build_activity_days, build_register_days
from dayloom.plans.warehouse import Warehouse


@dataclass
class DailyInputs:
    """Landed inputs of a run.  The optional states stand in for the warehouse's own
    previous day when the tables were kept elsewhere until now."""

    ad_insights: DataFrame
    ad_list: DataFrame
    register_log: DataFrame
    login_log: DataFrame
    previous_snapshot: DataFrame | None = None
    previous_bitmaps: DataFrame | None = None


def parse_run_date(text: str) -> dt.date:
    """A run date given as YYYYMMDD text."""
    return dt.datetime.strptime(text, "%Y%m%d").date()


def run_daily(wh: Warehouse, inputs: DailyInputs, run_date: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Run the four jobs for ``run_date``; return rows per table in the day's partition.

    The report is one lazy DataFrame (a row count per table), evaluated by one action.
    """
    day = parse_run_date(run_date)
    ads_jobs.ingest_day(wh, inputs.ad_insights, inputs.ad_list, day)
    ads_jobs.build_fact_days(wh, wh.staging.scan_day(day.isoformat()), [day.isoformat()])
    build_register_days(wh, inputs.register_log, day, day, tz, previous=inputs.previous_snapshot)
    build_activity_days(wh, inputs.login_log, day, day, tz, previous=inputs.previous_bitmaps)
    parts = [
        ("staging", wh.staging.scan_day(day.isoformat())),
        ("fact", wh.fact.scan_day(day)),
        ("snapshot", wh.snapshot.scan_day(day)),
        ("bitmap", wh.bitmap.scan_day(day)),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(day).alias("dtstatdate"), "rows"
        )
        for name, df in parts
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
