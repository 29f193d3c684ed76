"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file in this folder answers the job of the same name over views named
after the landed tables.  Files may use the placeholders below for the parsed logs, so
the JSON and local-day rules are written once:

* ``@REG@``   - register_log with local_day, uid, platform and os.
* ``@LOGIN@`` - login_log with local_day and uid.
* ``@INGEST@`` - the daily ingest's staging rows for every insight day.
* ``@STAGING@`` - ads_staging with every insight day replaced by its ingest rows.
* ``@FACT@``  - the typed cost fact of ``@STAGING@``.
* ``@SQL:<job>@`` - another job's statement, as a subquery.
* ``@INTIME:<job>@`` - the same over the log rows that landed on their own local day.

The SQL is an independent statement of each job's result, used to test the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Seconds east of UTC of the reporting zone (Asia/Singapore, UTC+8, no daylight saving).
REPORTING_OFFSET_SECONDS = 8 * 3600


def _scalar(key: str) -> str:
    return (
        f"CASE WHEN json_valid(data) AND json_type(data) = 'OBJECT' "
        f"AND json_type(data, '$.{key}') NOT IN ('NULL', 'OBJECT', 'ARRAY') "
        f"THEN json_extract_string(data, '$.{key}') END"
    )


LOCAL_DAY_SQL = (
    f"(DATE '1970-01-01' + CAST(floor((epoch(time) + {REPORTING_OFFSET_SECONDS}) / 86400) AS INTEGER))"
)

PARSED_REGISTER_SQL = f"""(SELECT time, game_name, data, load_time, local_day, uid, platform,
        CASE platform WHEN 'android' THEN 'gp' WHEN 'ios' THEN 'ios' END AS os
   FROM (SELECT time, game_name, data, load_time, {LOCAL_DAY_SQL} AS local_day,
                {_scalar('uid')} AS uid, {_scalar('platform')} AS platform
           FROM register_log) r0)"""

PARSED_LOGIN_SQL = f"""(SELECT time, game_name, data, load_time, {LOCAL_DAY_SQL} AS local_day,
        {_scalar('uid')} AS uid
   FROM login_log)"""


# Unicode word characters, as Java's \\w under UNICODE_CHARACTER_CLASS.
_UWORD = r"[\p{L}\p{Mn}\p{Mc}\p{Me}\p{Nd}\p{Pc}]"
CAMPAIGN_OS_SQL = f"lower(nullif(regexp_extract(campaign_name, '^({_UWORD}+)-', 1), ''))"
CAMPAIGN_GAME_SQL = (
    "CASE lower(nullif(regexp_extract(campaign_name, '-([A-Za-z0-9_]+)-', 1), '')) "
    "WHEN 'mosbrook' THEN 'mossbrook' "
    "ELSE lower(nullif(regexp_extract(campaign_name, '-([A-Za-z0-9_]+)-', 1), '')) END"
)


def _int_text(field: str) -> str:
    return (
        f"CASE WHEN regexp_matches(a.\"{field}\", '^\\s*[+-]?[0-9]+\\s*$') "
        f"THEN TRY_CAST(trim(a.\"{field}\") AS BIGINT) END"
    )


INSTALL_SQL = f"""CASE WHEN a IS NULL THEN ''
     WHEN setting = '1d_view_1d_click' THEN CAST(
          CASE WHEN {_int_text('1d_click')} IS NOT NULL AND {_int_text('1d_view')} IS NOT NULL
               THEN {_int_text('1d_click')} + {_int_text('1d_view')}
               ELSE coalesce({_int_text('1d_click')}, {_int_text('1d_view')}) END AS VARCHAR)
     WHEN setting = '1d_click' THEN coalesce(CAST({_int_text('1d_click')} AS VARCHAR), '')
     WHEN setting = 'skan' THEN CAST({_int_text('skan_click')} AS VARCHAR)
     ELSE '0' END"""

_COPIED = ["campaign_name", "adset_name", "age", "gender", "date_start", "date_stop", "spend", "impressions", "reach", "clicks"]

INGEST_SQL = f"""(SELECT DISTINCT date_start AS imp_date,
        {", ".join(f"coalesce({c}, '') AS {c}" for c in _COPIED[:2])},
        {CAMPAIGN_OS_SQL} AS os,
        {", ".join(f"coalesce({c}, '') AS {c}" for c in _COPIED[2:])},
        {INSTALL_SQL} AS install
   FROM (SELECT p.*, list_filter(p.actions, lambda x: contains(x.action_type, 'mobile_app_install'))[1] AS a
           FROM (SELECT i.*, l.attribution_setting AS setting
                   FROM ad_insights i JOIN ad_list l ON i.ad_name = l.ad_name
                  WHERE i.date_start = i.date_stop) p) q)"""

STAGING_SQL = f"""(SELECT imp_date, campaign_name, adset_name, os, age, gender, date_start, date_stop, spend,
        impressions, reach, clicks, install FROM ads_staging
  WHERE coalesce(imp_date NOT IN (SELECT date_start FROM ad_insights WHERE date_start = date_stop), true)
  UNION ALL SELECT * FROM {INGEST_SQL} h)"""


def _metric(c: str) -> str:
    return f"CAST(CASE WHEN {c} = '' THEN '0' ELSE {c} END AS DECIMAL(38, 9))"


def fact_sql(staging: str) -> str:
    return f"""(SELECT CAST(imp_date AS DATE) AS dtstatdate, campaign_name, {CAMPAIGN_GAME_SQL} AS game_name, os, age,
        gender, {", ".join(f"{_metric(c)} AS {c}" for c in ["impressions", "reach", "clicks", "install", "spend"])}
   FROM {staging} s)"""


def in_time(sql: str) -> str:
    """``sql`` over the log rows that landed on their own local day."""
    landed_day = LOCAL_DAY_SQL.replace("(time)", "(load_time)")
    for log in ("register_log", "login_log"):
        sql = sql.replace(f"FROM {log}", f"FROM (SELECT * FROM {log} WHERE {landed_day} <= {LOCAL_DAY_SQL}) in_time")
    return sql


def _include(sql: str) -> str:
    """Replace ``@SQL:<job>@`` and ``@INTIME:<job>@`` with that job's statement, as a subquery."""
    for mark in ("@SQL:", "@INTIME:"):
        while mark in sql:
            start = sql.index(mark)
            end = sql.index("@", start + 1)
            statement = expand((_HERE / f"{sql[start + len(mark) : end]}.sql").read_text())
            sql = sql[:start] + "(" + (in_time(statement) if mark == "@INTIME:" else statement) + ")" + sql[end + 1 :]
    return sql


def expand(sql: str) -> str:
    return (
        _include(sql)
        .replace("@REG@", PARSED_REGISTER_SQL)
        .replace("@LOGIN@", PARSED_LOGIN_SQL)
        .replace("@FACT@", fact_sql(STAGING_SQL))
        .replace("@STAGING@", STAGING_SQL)
        .replace("@INGEST@", INGEST_SQL)
        .replace("@CAMPAIGN_OS@", CAMPAIGN_OS_SQL)
        .replace("@CAMPAIGN_GAME@", CAMPAIGN_GAME_SQL)
        .replace("@INSTALL@", INSTALL_SQL)
    )


def all_oracles() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job with a reference statement."""
    return {p.stem: expand(p.read_text()) for p in sorted(_HERE.glob("*.sql"))}
