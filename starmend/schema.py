"""Table specifications of the contact-center star schema.

A :class:`TableSpec` names a table, its key column, its declared column types,
the columns that hold ISO-8601 time text, and (for the fact) its foreign keys.
Every operator in the library takes the key and the columns from a spec, so the
same code maintains any table with one key column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class StarSchemaError(ValueError):
    """Raised when input tables break a structural rule of the refresh."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]
    time_columns: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType | None:
        for c, t in self.columns:
            if c == column:
                return t
        return None

    @property
    def changes_name(self) -> str:
        """Name of the table's change log."""
        return CHANGE_LOGS[self.name]

    @property
    def file_prefix(self) -> str:
        """Prefix of the table's change files, as in ``<table>_delta_202601.csv``."""
        return f"{self.name}_"


S = T.StringType()
D = T.DoubleType()

INTERACTIONS = TableSpec(
    name="interactions",
    key="interaction_id",
    columns=(
        ("interaction_id", S),
        ("timestamp", S),
        ("channel", S),
        ("category_id", S),
        ("agent_id", S),
        ("contact_center_id", S),
        ("interaction_start", S),
        ("agent_resolution_timestamp", S),
        ("interaction_end", S),
        ("call_duration_minutes", D),
        ("satisfaction_rating", D),
    ),
    time_columns=("timestamp", "interaction_start", "agent_resolution_timestamp", "interaction_end"),
    foreign_keys=(
        ("agent_id", "agents"),
        ("contact_center_id", "contact_centers"),
        ("category_id", "service_categories"),
    ),
)

AGENTS = TableSpec(
    name="agents",
    key="agent_id",
    columns=(
        ("agent_id", S),
        ("full_name", S),
        ("contact_center_id", S),
        ("hire_date", T.DateType()),
        ("category_id", S),
    ),
)

CONTACT_CENTERS = TableSpec(
    name="contact_centers",
    key="contact_center_id",
    columns=(("contact_center_id", S), ("contact_center_name", S), ("location", S)),
)

SERVICE_CATEGORIES = TableSpec(
    name="service_categories",
    key="category_id",
    columns=(("category_id", S), ("category_name", S), ("department", S)),
)

# Snapshot table name -> name of its change log table.
CHANGE_LOGS = {
    "interactions": "interaction_changes",
    "agents": "agent_changes",
    "contact_centers": "contact_center_changes",
    "service_categories": "service_category_changes",
}

# Dimensions first, then the fact: the order in which the refresh replays them.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (AGENTS, CONTACT_CENTERS, SERVICE_CATEGORIES, INTERACTIONS)
}
DIMENSIONS = (AGENTS, CONTACT_CENTERS, SERVICE_CATEGORIES)

ACTION = "action"
SOURCE_FILE = "source_file"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("month", S),
        T.StructField("contact_center_name", S),
        T.StructField("department", S),
        T.StructField("total_interactions", T.LongType()),
        T.StructField("total_calls", T.LongType()),
        T.StructField("total_call_duration", D),
    ]
)


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    """Columns of ``required`` that ``df`` lacks; reads only the schema."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, table: str, required: list[str]) -> None:
    """Raise :class:`StarSchemaError` naming table and column if one is absent."""
    gone = missing_columns(df, required)
    if gone:
        raise StarSchemaError(
            f"{table} table is missing required column(s): {', '.join(repr(c) for c in gone)}"
        )
