"""Column expressions: action normalising, time zones and measures."""

from starmend.functions.actions import (
    ADD,
    DELETE,
    UPDATE,
    VALID_ACTIONS,
    action_priority,
    fills_text,
    is_valid_action,
    normalize_action,
)
from starmend.functions.measures import is_call, ratio
from starmend.functions.times import (
    EASTERN,
    local_label,
    local_month,
    local_wall_clock,
    localize_text,
    minutes_between,
    month_of_label,
    offset_minutes,
    parse_utc,
    utc_month,
    utc_wall_clock,
)

__all__ = [
    "ADD",
    "DELETE",
    "EASTERN",
    "UPDATE",
    "VALID_ACTIONS",
    "action_priority",
    "fills_text",
    "is_call",
    "is_valid_action",
    "local_label",
    "local_month",
    "local_wall_clock",
    "localize_text",
    "minutes_between",
    "month_of_label",
    "normalize_action",
    "offset_minutes",
    "parse_utc",
    "ratio",
    "utc_month",
    "utc_wall_clock",
]
