"""Reading and writing tables as CSV, JSON or Parquet datasets.

Every table is one dataset directory written by Spark's own writers (one file
per task), so publishing scales with the cluster. The format is chosen by name
on write and by name or file extension on read; anything else is a
``ValueError`` raised before a row is read or written.

CSV is read with every column as text under its header name and then cast to
the declared types with ``try_cast``, so reordered headers never swap values
and a lone space in a numeric field becomes null instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmend.schema import TableSpec
from starmend.sources.tables import conform

FORMATS = ("csv", "json", "parquet")

# Written for null fields only on read-back of our own CSV output, so that a
# quoted empty field ("") reads back as empty text and a bare one as null.
_NO_NULL_TOKEN = "\u0000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    # Values may hold line feeds, so a file is read by one task: keep files moderate.
    "maxRecordsPerFile": "500000",
}

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    # A compressed file is read by one task, too.
    "maxRecordsPerFile": "500000",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


# Texts that exports commonly write for a missing value.
NULL_SPELLINGS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"Unsupported format: {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def format_of(path: str) -> str:
    """Format named by a path's extension (``.csv``, ``.json``, ``.parquet``)."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    ext = name.rsplit(".", 1)[-1].lower() if "." in name else ""
    if ext not in FORMATS:
        raise ValueError(f"Unsupported format: {('.' + ext) if ext else name!r}")
    return ext


def publish(df: DataFrame, path: str, fmt: str = "parquet", compression: str | None = None) -> None:
    """Write ``df`` as one dataset directory in ``fmt``, replacing earlier output.

    CSV keeps outer white space and writes null as an empty field; JSON writes
    one object per row with null fields written out. ``compression`` is a codec
    that Spark knows for the format, such as ``gzip``, which makes text files
    several times smaller; by default text is written plain and Parquet with zstd.
    """
    check_format(fmt)
    writer = df.write.mode("overwrite")
    if compression or fmt == "parquet":
        writer = writer.option("compression", compression or "zstd")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "json":
        writer.options(**JSON_WRITE_OPTIONS).json(path)
    else:
        writer.parquet(path)


def read_csv_text(
    spark: SparkSession,
    path: str | list[str],
    empty_as_null: bool = True,
    multi_line: bool = False,
    nulls: Collection[str] = (),
    path_column: str | None = None,
) -> DataFrame:
    """CSV with a header, every column as text under its header name.

    A bare empty field is null. A quoted empty field is null too unless
    ``empty_as_null`` is false. Lines end at LF only, so a CR inside a value is
    kept; ``multi_line`` also allows LF inside quoted values, at the cost of one
    task per file. A field whose whole text is one of ``nulls`` is null, quoted
    or not. ``path_column`` names a further column for the path of each row's
    file. Several files must have the same header.
    """
    opts = dict(CSV_READ_OPTIONS)
    if not empty_as_null:
        opts.update(nullValue=_NO_NULL_TOKEN, emptyValue="")
    if multi_line:
        opts["multiLine"] = "true"
    df = spark.read.options(**opts).csv(path)
    values = {c: F.col(f"`{c}`") for c in df.columns}
    last = df.columns[-1] if df.columns else ""
    if last.endswith("\r"):
        # Lines end in CR LF: the CR belongs to neither the last name nor its values.
        bare = F.regexp_replace(values.pop(last), r"\r\z", "")
        values[last[:-1]] = F.nullif(bare, F.lit("")) if empty_as_null else bare
    if nulls:
        values = {c: F.when(~v.isin(*nulls), v) for c, v in values.items()}
    if path_column:
        values[path_column] = F.col("_metadata.file_path")
    return df.select(*(v.alias(c) for c, v in values.items()))


def read_json_records(spark: SparkSession, path: str, schema: T.StructType, array: bool = False) -> DataFrame:
    """JSON Lines, or documents holding an array of records, with declared types.

    The columns are those that the records have: declared ones first, in their
    order, then others as text. Only a dataset without records has all declared
    columns.
    """
    reader = spark.read.option("primitivesAsString", "true")
    if array:
        reader = reader.option("multiLine", "true")
    df = reader.json(path)
    if not df.columns:
        return spark.createDataFrame([], schema)
    types = {f.name: f.dataType for f in schema.fields}
    declared = [F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items() if c in df.columns]
    return df.select(*declared, *(F.col(f"`{c}`") for c in df.columns if c not in types))


def read_published(
    spark: SparkSession,
    path: str,
    fmt: str,
    spec: TableSpec | None = None,
    schema: T.StructType | None = None,
    typed: bool = True,
) -> DataFrame:
    """Read a dataset written by :func:`publish` back with its declared types."""
    check_format(fmt)
    declared = schema if schema is not None else (spec.schema if spec is not None else None)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "json":
        if declared is None:
            raise ValueError("reading JSON needs a declared schema")
        return read_json_records(spark, path, declared)
    else:
        df = read_csv_text(spark, path, empty_as_null=False, multi_line=True)
        if not typed:
            return df
    if spec is not None:
        return conform(df, spec)
    if declared is not None:
        return df.select(*[df[f.name].try_cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def read_table(spark: SparkSession, path: str, spec: TableSpec | None = None, json_lines: bool = False) -> DataFrame:
    """Read a file or dataset by its extension: CSV, JSON or Parquet.

    JSON documents hold an array of records each, or with ``json_lines`` one
    record per line, as :func:`publish` writes them.
    """
    fmt = format_of(path)
    if fmt == "csv":
        df = read_csv_text(spark, path)
        return conform(df, spec) if spec is not None else df
    if fmt == "json":
        if spec is None:
            return spark.read.option("multiLine", str(not json_lines).lower()).json(path)
        return read_json_records(spark, path, spec.schema, array=not json_lines)
    df = spark.read.parquet(path)
    return conform(df, spec) if spec is not None else df
