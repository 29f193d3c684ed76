"""Parsing of ad campaign and ad names into os and game tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known misspellings of game names found in campaign names, and their correction.
GAME_ALIASES = {"mosbrook": "mossbrook"}

# Leading run of Unicode word characters directly followed by a hyphen: "iOS-Alpha-1".
CAMPAIGN_OS_PATTERN = r"(?U)^(\w+)-"
# Unicode word characters after the first hyphen-space: "Promo - iOS - Spring v2".
AD_NAME_OS_PATTERN = r"(?U)- (\w+)"
# First run of ASCII word characters enclosed by two hyphens: "GP-Mossbrook-US-1".
CAMPAIGN_GAME_PATTERN = r"-([A-Za-z0-9_]+)-"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _extract_or_null(c: Column, pattern: str) -> Column:
    # regexp_extract gives '' without a match; every pattern here captures one or more
    # characters, so '' can only mean "no match".
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def os_from_campaign(name: Column | str) -> Column:
    """Lowercased leading word of a campaign name when a hyphen follows it, else NULL."""
    return F.lower(_extract_or_null(_col(name), CAMPAIGN_OS_PATTERN))


def os_from_ad_name(name: Column | str) -> Column:
    """Lowercased word after the first '- ' of an exported ad name, else NULL.

    An en dash does not count as a hyphen.
    """
    return F.lower(_extract_or_null(_col(name), AD_NAME_OS_PATTERN))


def apply_aliases(name: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Replace known misspellings; other values, NULL included, pass through."""
    c = _col(name)
    mapping = GAME_ALIASES if aliases is None else aliases
    if not mapping:
        return c
    expr = None
    for wrong, right in mapping.items():
        expr = F.when(c == wrong, right) if expr is None else expr.when(c == wrong, right)
    return expr.otherwise(c)


def game_from_campaign(name: Column | str, aliases: dict[str, str] | None = None) -> Column:
    """Lowercased first hyphen-enclosed ASCII word of a campaign name, aliases applied."""
    return apply_aliases(F.lower(_extract_or_null(_col(name), CAMPAIGN_GAME_PATTERN)), aliases)


def has_campaign_os(name: Column | str) -> Column:
    return F.coalesce(_col(name).rlike(CAMPAIGN_OS_PATTERN), F.lit(False))


def has_campaign_game(name: Column | str) -> Column:
    return F.coalesce(_col(name).rlike(CAMPAIGN_GAME_PATTERN), F.lit(False))
