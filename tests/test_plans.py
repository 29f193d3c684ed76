"""Plan checks: no Python in the hot path, filters reach the scan, top-k runs before the shuffle."""

import datetime as dt
import inspect

import pytest

from dayloom.operators.events import login_uids, register_keys
from dayloom.plans import ads_reports, user_reports
from dayloom.sources import landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _reports():
    for module in (user_reports, ads_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_default:
                yield name, fn


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", list(_reports()))
def test_reports_stay_in_the_jvm(spark, tables_small, name, fn):
    plan = _plan(fn(spark, tables_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_event_day_filters_reach_the_scan(spark, tables_small):
    day = dt.date(2025, 3, 1)
    for df in (
        register_keys(landed.register_log(spark, tables_small), day, day),
        login_uids(landed.login_log(spark, tables_small), day, day),
    ):
        plan = _plan(df)
        assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan


def test_top_k_is_limited_before_the_shuffle(spark, tables_small):
    plan = _plan(user_reports.top_login_uids(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, tables_small):
    plan = _plan(user_reports.daily_active_users(spark, tables_small))
    assert "ReadSchema: struct<time:timestamp,game_name:string,data:string>" in plan
