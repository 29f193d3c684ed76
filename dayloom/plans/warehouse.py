"""The tables one tenant's warehouse keeps, under a single root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from dayloom.sources.schemas import (
    BITMAP, COST_FACT, LOGIN_PATCHES, PLAYER_SKETCHES, QUARANTINE, SNAPSHOT, SNAPSHOT_HISTORY, STAGING,
)
from dayloom.sources.store import DayTable

SNAPSHOT_TABLE = "dwd_full_user_reg_d"
BITMAP_TABLE = "dwm_full_user_active_bitmap"
STAGING_TABLE = "etl_fb_ads"
FACT_TABLE = "dwd_ads_cost_install"
HISTORY_TABLE = "dwd_user_reg_history"
QUARANTINE_TABLE = "bitmap_quarantine"
PATCHES_TABLE = "late_login_patches"
SKETCHES_TABLE = "daily_player_sketches"


@dataclass
class Warehouse:
    """Day-partitioned tables of one tenant: staging, fact, snapshot and bitmap, and what keeps these right."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DayTable:
        schemas = {
            SNAPSHOT_TABLE: (SNAPSHOT, "dtstatdate"),
            BITMAP_TABLE: (BITMAP, "dtstatdate"),
            STAGING_TABLE: (STAGING, "imp_date"),
            FACT_TABLE: (COST_FACT, "dtstatdate"),
            HISTORY_TABLE: (SNAPSHOT_HISTORY, "first_day"),
            QUARANTINE_TABLE: (QUARANTINE, "dtstatdate"),
            PATCHES_TABLE: (LOGIN_PATCHES, "day"),
            SKETCHES_TABLE: (PLAYER_SKETCHES, "local_day"),
        }
        schema, day_col = schemas[name]
        # Snapshot files are clustered by reg_date so a day's new registrations (the
        # bitmap's seeds) are read from a few row groups.
        cluster = ("reg_date",) if name == SNAPSHOT_TABLE else ()
        return DayTable(self.spark, f"{self.root.rstrip('/')}/{name}", schema, day_col, cluster)

    @property
    def snapshot(self) -> DayTable:
        return self.table(SNAPSHOT_TABLE)

    @property
    def bitmap(self) -> DayTable:
        return self.table(BITMAP_TABLE)

    @property
    def staging(self) -> DayTable:
        return self.table(STAGING_TABLE)

    @property
    def fact(self) -> DayTable:
        return self.table(FACT_TABLE)

    @property
    def history(self) -> DayTable:
        return self.table(HISTORY_TABLE)

    @property
    def quarantine(self) -> DayTable:
        return self.table(QUARANTINE_TABLE)

    @property
    def patches(self) -> DayTable:
        return self.table(PATCHES_TABLE)

    @property
    def sketches(self) -> DayTable:
        return self.table(SKETCHES_TABLE)
