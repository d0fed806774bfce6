"""Text lines to tables, and the warehouse catalog.

Lines arrive as ``(line_id, line)`` rows (one row per line of a text file, as
``spark.read.text`` plus a line number gives them). Fields are split with
built-in expressions; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_EDGE_SPACE = r"^\s+|\s+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_INTEGER = r"^-?[0-9]+\z"


def split_fields(line: Column, sep: str) -> Column:
    """Fields of a line split at every ``sep`` (empty fields kept)."""
    return F.split(line, sep, -1)


def parse_records(lines: DataFrame, columns: list[str], sep: str = " ") -> DataFrame:
    """Lines with at least ``len(columns)`` fields as text columns, keeping
    ``line_id``; extra fields are ignored. Returns ``(parsed, dropped)``."""
    fields = lines.select("line_id", "line", split_fields(F.col("line"), sep).alias("_f"))
    enough = F.size("_f") >= len(columns)
    parsed = fields.where(enough).select(
        "line_id", *[F.col("_f").getItem(i).alias(c) for i, c in enumerate(columns)])
    dropped = fields.where(~enough).select("line_id", "line")
    return parsed, dropped


def decimal_value(text: Column) -> Column:
    """Text that reads as a decimal number (surrounding white space ignored)
    as DECIMAL(38, 18); NULL otherwise."""
    trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("decimal(38,18)"))


def int32_value(text: Column) -> Column:
    """An optional minus sign and digits within the 32-bit range as INT; else NULL."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def ensure_table(spark: SparkSession, name: str, ddl_columns: str, location: str) -> None:
    """Create a Parquet table at ``location`` if the catalog has none of that name.

    The explicit location keeps the data in the warehouse across sessions: a
    later session re-creates the definition over the same files.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl_columns}) USING parquet "
              f"LOCATION '{location}'")


def list_tables(spark: SparkSession, database: str = "default") -> DataFrame:
    """Catalog tables of a database (temporary views left out)."""
    return spark.sql(f"SHOW TABLES IN {database}").where(~F.col("isTemporary")) \
        .select("namespace", "tableName", "isTemporary")
