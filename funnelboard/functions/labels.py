"""Expressions for product segments, status bands, leaderboard tiers and string normalization."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import element_at, least, lit, translate, trim, when

from funnelboard.settings import ReportSpec

# Leaderboard tiers and their badges in rank order. The last tier covers all remaining ranks.
TIER_BADGES = {"gold": "🥇", "silver": "🥈", "bronze": "🥉", "plain": "🔹"}
PODIUM_PLACES = len(TIER_BADGES) - 1


def product_segment(product_name: Column, ezw_keywords: Sequence[str]) -> Column:
    """Return ``ezw`` if the name contains a keyword (ASCII case-insensitive), otherwise ``ih``; null for null input."""
    if not ezw_keywords:
        return when(product_name.isNotNull(), "ih")
    pattern = "(?i)" + "|".join(re.escape(keyword) for keyword in ezw_keywords)
    return when(product_name.rlike(pattern), "ezw").when(product_name.isNotNull(), "ih")


def status_band(percentage: Column, spec: ReportSpec) -> Column:
    """Classify a percentage as ``red``, ``amber`` or ``green`` using the report's thresholds, preserving nulls."""
    return (
        when(percentage >= spec.green_from, "green")
        .when(percentage >= spec.amber_from, "amber")
        .when(percentage.isNotNull(), "red")
    )


def podium_tier(rank: Column) -> Column:
    """Return ``gold``, ``silver`` or ``bronze`` for the top three ranks, otherwise ``plain``."""
    return _lookup_by_position(rank, list(TIER_BADGES))


def podium_badge(rank: Column) -> Column:
    """Return the badge for a rank's ``podium_tier``."""
    return _lookup_by_position(rank, list(TIER_BADGES.values()))


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def normalize_code(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters, leaving other letters unchanged."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def _lookup_by_position(position: Column, choices: list[str]) -> Column:
    return element_at(lit(choices), least(position, lit(len(choices))))
