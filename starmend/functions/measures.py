"""Small measure expressions used by the report and the questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_call(channel: Column | str) -> Column:
    """1 when the channel, lower-cased but not trimmed, is ``phone``; else 0 (null too)."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.lower(c).eqNullSafe("phone").cast("int")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded quotient; null when the denominator is 0 or null, never infinite."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.when(d != 0, n.cast("double") / d.cast("double"))
