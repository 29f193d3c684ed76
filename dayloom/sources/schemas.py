"""Declared schemas of the landed inputs and of the tables the jobs maintain.

Every read names its schema, so nothing is inferred and a day column written as text is
never read back as a date.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampType()
L = T.LongType()
METRIC = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Landed event logs: event time, game, JSON payload, time the row landed.
EVENT_LOG = _struct(("time", TS), ("game_name", S), ("data", S), ("load_time", TS))

# Registration snapshot, one row per registered (game, os, uid) and stored day.
SNAPSHOT = _struct(("dtstatdate", D), ("reg_date", D), ("game_name", S), ("os", S), ("uid", S))

# Activity bitmap: snapshot columns plus one 0/1 character per day since reg_date.
BITMAP = _struct(
    ("dtstatdate", D), ("reg_date", D), ("game_name", S), ("os", S), ("uid", S), ("bitmap", S)
)

# Faulty bitmap rows set aside, each with its problems.
QUARANTINE = T.StructType([*BITMAP.fields, T.StructField("problems", T.ArrayType(S), True)])

# Changes of the snapshot: from first_day on there are so many copies of the row.
SNAPSHOT_HISTORY = _struct(("first_day", D), ("reg_date", D), ("game_name", S), ("os", S), ("uid", S), ("copies", L))

# Days on which stored bitmaps miss a late login.
LOGIN_PATCHES = _struct(("day", D), ("game_name", S), ("uid", S), ("rows_patched", L))

# One theta sketch of the players of each game and day.
PLAYER_SKETCHES = _struct(("local_day", D), ("game_name", S), ("players", T.BinaryType()))

AD_LIST = _struct(("ad_name", S), ("ad_id", L), ("attribution_setting", S))

ACTION = T.StructType(
    [
        T.StructField("action_type", S, True),
        T.StructField("value", S, True),
        T.StructField("1d_click", S, True),
        T.StructField("1d_view", S, True),
        T.StructField("skan_click", S, True),
    ]
)

AD_INSIGHTS = T.StructType(
    [
        T.StructField(name, dtype, True)
        for name, dtype in [
            ("ad_name", S),
            ("ad_id", L),
            ("campaign_name", S),
            ("adset_name", S),
            ("age", S),
            ("gender", S),
            ("date_start", S),
            ("date_stop", S),
            ("spend", S),
            ("impressions", S),
            ("reach", S),
            ("clicks", S),
            ("attribution_setting", S),
            ("actions", T.ArrayType(ACTION, True)),
        ]
    ]
)

# Staging columns in their stored order; every value is text.
STAGING_COLUMNS = [
    "imp_date",
    "campaign_name",
    "adset_name",
    "os",
    "age",
    "gender",
    "date_start",
    "date_stop",
    "spend",
    "impressions",
    "reach",
    "clicks",
    "install",
]
STAGING = _struct(*[(c, S) for c in STAGING_COLUMNS])

METRIC_COLUMNS = ["impressions", "reach", "clicks", "install", "spend"]
COST_FACT = _struct(
    ("dtstatdate", D),
    ("campaign_name", S),
    ("game_name", S),
    ("os", S),
    ("age", S),
    ("gender", S),
    *[(c, METRIC) for c in METRIC_COLUMNS],
)

EXPORT_LINES = _struct(("file_name", S), ("line_no", T.IntegerType()), ("line", S))

# Table name -> schema of the landed inputs a tables folder holds.
LANDED = {
    "register_log": EVENT_LOG,
    "login_log": EVENT_LOG,
    "user_reg_prev": SNAPSHOT,
    "user_bitmap_prev": BITMAP,
    "ad_list": AD_LIST,
    "ad_insights": AD_INSIGHTS,
    "ads_staging": STAGING,
    "ad_export_lines": EXPORT_LINES,
}
