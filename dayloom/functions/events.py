"""Column expressions for landed game-server events.

Event times are UTC instants; the reporting day is the calendar date in the reporting
zone (Asia/Singapore by default, UTC+8, so a day turns at 16:00 UTC).  Payloads are JSON
text read on demand.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Singapore"

# Platform words in the registration payload and the os code each maps to (case-sensitive).
PLATFORM_OS = {"android": "gp", "ios": "ios"}

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of a UTC instant in zone ``tz``.

    ``from_utc_timestamp`` shifts the instant to the zone's wall clock without looking
    at the session zone, and the day number is then plain integer arithmetic, so the
    result does not depend on ``spark.sql.session.timeZone``.
    """
    wall = F.unix_micros(F.from_utc_timestamp(_col(ts), tz))
    return F.date_from_unix_date(F.floor(wall / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_start_utc(day: dt.date, tz: str = DEFAULT_TZ) -> dt.datetime:
    """The UTC instant at which local ``day`` begins in ``tz``."""
    local = dt.datetime.combine(day, dt.time(0), tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc)


def in_local_days(ts: Column | str, first: dt.date, last: dt.date, tz: str = DEFAULT_TZ) -> Column:
    """Half-open UTC range covering local days ``first`` to ``last``.

    Unlike a predicate on ``local_day(ts)``, both bounds are plain comparisons on the
    stored column and reach the Parquet reader as pushed filters.
    """
    lo = day_start_utc(first, tz)
    hi = day_start_utc(last + dt.timedelta(days=1), tz)
    c = _col(ts)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def json_scalar(data: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as text.

    A JSON string gives its exact text and a number its digits.  The value is NULL when
    the key is missing or null, when it holds an object or an array, and when the text
    is not valid JSON (for example cut off).  ``get_json_object`` does the hot path in a
    single streaming pass; only values that look like an object or an array are parsed
    again as a variant to tell a nested value from a string that starts with a bracket.
    """
    d = _col(data)
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(d), f"$.{key}", "variant"))
    nested = F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))

    def text(raw: Column) -> Column:
        # Nested CASE branches are evaluated lazily, so the variant parse runs only for the
        # rare values that start with a bracket.
        looks_nested = raw.startswith("{") | raw.startswith("[")
        return F.when(looks_nested, F.when(nested, F.lit(None).cast("string")).otherwise(raw)).otherwise(raw)

    # As the element of an array the value is read once, however often the rule names it.
    return F.transform(F.array(F.get_json_object(d, f"$.{key}")), text)[0]


def is_json_object(data: Column | str) -> Column:
    """True when the text parses as a JSON object (not NULL, not cut off, not a scalar)."""
    return F.json_object_keys(_col(data)).isNotNull()


def platform_to_os(platform: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Map a platform word to its os code; unknown words and other case give NULL."""
    p = _col(platform)
    expr = None
    for word, code in (mapping or PLATFORM_OS).items():
        expr = F.when(p == word, code) if expr is None else expr.when(p == word, code)
    return expr
