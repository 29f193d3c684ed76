import os
import tempfile
from pathlib import Path

import pytest

from dayloom.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dayloom-tests-")
    session = build_session("local[4]", shuffle_partitions=4, app="dayloom-tests", checkpoint_dir=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return str(data_root() / "odd")


@pytest.fixture
def written_plans(monkeypatch):
    """The physical plans of the frames written into day tables, by table folder, in order."""
    from dayloom.sources.store import DayTable

    plans: dict[str, list[str]] = {}
    replace_days = DayTable.replace_days

    def noted(table, df, days, **how):
        plan = df._jdf.queryExecution().executedPlan().toString()
        plans.setdefault(table.root.rsplit("/", 1)[1], []).append(plan if how.get("grouped") else f"Exchange by day\n{plan}")
        return replace_days(table, df, days, **how)

    monkeypatch.setattr(DayTable, "replace_days", noted)
    return plans
