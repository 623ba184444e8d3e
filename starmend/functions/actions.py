"""Column expressions for the ``action`` field of change logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADD = "add"
UPDATE = "update"
DELETE = "delete"
VALID_ACTIONS = (ADD, UPDATE, DELETE)

# Outer white space removed from an action: spaces, tabs, CR, LF and the
# other ASCII blanks that ``str.strip`` also drops.
_OUTER_BLANKS = r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$"


def normalize_action(raw: Column | str) -> Column:
    """Lower-case the action and strip outer white space; inner text is kept."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.lower(F.regexp_replace(c, _OUTER_BLANKS, ""))


def is_valid_action(action: Column) -> Column:
    """True for add, update or delete; false for anything else, null included."""
    return F.coalesce(action.isin(*VALID_ACTIONS), F.lit(False))


def action_priority(action: Column) -> Column:
    """Rank of an action inside one change file: add 3 beats update 2 beats delete 1."""
    return (
        F.when(action == ADD, F.lit(3))
        .when(action == UPDATE, F.lit(2))
        .when(action == DELETE, F.lit(1))
    )


def fills_text(action: Column) -> Column:
    """True when applying a row with this action triggers the ``Unknown`` fill."""
    return action.isin(ADD, UPDATE)
