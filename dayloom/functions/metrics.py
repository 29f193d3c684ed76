"""Metric typing and install attribution for ad rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.sources.schemas import METRIC

# The action type whose window counts are installs (matched as a substring).
INSTALL_ACTION = "mobile_app_install"

# Attribution settings with their own install rule; any other setting counts '0'.
SUM_CLICK_AND_VIEW = "1d_view_1d_click"
CLICK_ONLY = "1d_click"
SKAN = "skan"

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_decimal(text: Column | str) -> Column:
    """Metric text as decimal(38,9): '' gives 0, NULL stays NULL.

    Any other non-number fails the job under ANSI mode, which is intended: a bad metric
    must not load silently.
    """
    c = _col(text)
    return F.when(c == "", F.lit("0")).otherwise(c).cast(METRIC)


def is_decimal_text(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(_DECIMAL_TEXT), F.lit(False))


def integer_or_null(text: Column | str) -> Column:
    """The text as a long when it is an integer ('3', ' 3', '+3'), else NULL ('3.0', '')."""
    c = _col(text)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("long"))


def first_install_action(actions: Column | str) -> Column:
    """The first action whose type contains the install action type, else NULL."""
    matching = F.filter(_col(actions), lambda a: a["action_type"].contains(INSTALL_ACTION))
    return F.get(matching, 0)


def attributed_installs(actions: Column | str, setting: Column | str) -> Column:
    """Install count as text, chosen by the listed attribution setting.

    With no install action the result is ''.  Otherwise: ``1d_view_1d_click`` sums the
    usable click and view counts, else takes the usable one; ``1d_click`` takes the click
    count or ''; ``skan`` takes ``skan_click``; any other (or NULL) setting gives '0'.
    NULL marks a row whose required count is missing, which a strict run rejects.
    """
    a = first_install_action(actions)
    s = _col(setting)
    click = integer_or_null(a["1d_click"])
    view = integer_or_null(a["1d_view"])
    skan = integer_or_null(a["skan_click"])
    both = F.when(click.isNotNull() & view.isNotNull(), click + view).otherwise(F.coalesce(click, view))
    chosen = (
        F.when(s == SUM_CLICK_AND_VIEW, both.cast("string"))
        .when(s == CLICK_ONLY, F.coalesce(click.cast("string"), F.lit("")))
        .when(s == SKAN, skan.cast("string"))
        .otherwise(F.lit("0"))
    )
    return F.when(a.isNull(), F.lit("")).otherwise(chosen)


def missing_required_count(actions: Column | str, setting: Column | str) -> Column:
    """True when an install action exists but the setting's required count is unusable."""
    a = first_install_action(actions)
    s = _col(setting)
    click = integer_or_null(a["1d_click"])
    view = integer_or_null(a["1d_view"])
    skan = integer_or_null(a["skan_click"])
    return a.isNotNull() & (
        ((s == SUM_CLICK_AND_VIEW) & click.isNull() & view.isNull()) | ((s == SKAN) & skan.isNull())
    )
