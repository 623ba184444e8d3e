"""Change-file tags: the month in a file name, the replay order, month selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmend.schema import SOURCE_FILE


def file_name(path: Column | str) -> Column:
    """Last path component of a path or URI."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/\\]*)$", 1)


def batch_month(source_file: Column | str = SOURCE_FILE) -> Column:
    """Six-digit month of a change file name, or null.

    The stem is the name without its extension (from the last dot on); its last
    ``_``-separated part is the month when it is exactly six ASCII digits.
    """
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    name = file_name(c)
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    last = F.element_at(F.split(stem, "_"), -1)
    return F.when(last.rlike(r"^[0-9]{6}$"), last)


def parse_months(months: str | None) -> frozenset[str]:
    """Comma list of months, items trimmed, empty items dropped; used as a set."""
    if not months:
        return frozenset()
    return frozenset(m.strip() for m in months.split(",") if m.strip())


def month_selected(months: frozenset[str], source_file: Column | str = SOURCE_FILE) -> Column:
    """Predicate for the files of the chosen months; an empty set selects every file."""
    if not months:
        return F.lit(True)
    return F.coalesce(batch_month(source_file).isin(*sorted(months)), F.lit(False))


def select_months(changes: DataFrame, months: frozenset[str] | str | None) -> DataFrame:
    """Rows of the change files whose month is selected; the snapshot is never filtered.

    The chosen file names are looked up first (one row per file), so the row
    filter becomes ``source_file IN (...)``, which Parquet scans push down and
    which skips row groups of unselected files.
    """
    chosen = parse_months(months) if isinstance(months, str) or months is None else months
    if not chosen:
        return changes
    files = [
        r[0]
        for r in changes.select(SOURCE_FILE).distinct().where(month_selected(chosen)).collect()
    ]
    return changes.where(F.col(SOURCE_FILE).isin(*files)) if files else changes.where(F.lit(False))
