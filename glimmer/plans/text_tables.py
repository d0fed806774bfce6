"""Text-table jobs: person lines through chained views, and the student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glimmer.functions.text import upper_names
from glimmer.sources.text import (
    decimal_value,
    ensure_table,
    int32_value,
    list_tables,
    parse_records,
    split_fields,
)
from glimmer.workspace import write_table

PEOPLE_COLUMNS = ["id", "name", "age"]
PEOPLE_VIEW = "people"
PEOPLE_IN_RANGE_VIEW = "people_in_age_range"
STUDENT_TABLE = "stu1"
STUDENT_COLUMNS = "key INT, value STRING"


def parse_people(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Space-separated ``id name age`` lines as text columns: ``(parsed, dropped)``."""
    return parse_records(lines, PEOPLE_COLUMNS, sep=" ")


def people_in_age_range(lines: DataFrame, work: str, low: int = 28, high: int = 30) -> DataFrame:
    """Names (upper-cased) of people aged strictly between ``low`` and ``high``.

    The parsed rows and the filtered rows are exposed as temporary views
    ``people`` and ``people_in_age_range``; lines with too few fields are written
    to ``work/dropped_lines`` and their number to ``work/dropped_line_count``. Ages that are not numbers never match.
    """
    spark = lines.sparkSession
    parsed, dropped = parse_people(lines)
    dropped = write_table(dropped, f"{work}/dropped_lines")
    write_table(dropped.agg(F.count("*").alias("dropped_lines")), f"{work}/dropped_line_count")
    parsed.createOrReplaceTempView(PEOPLE_VIEW)
    aged = parsed.where((decimal_value(F.col("age")) > low) & (decimal_value(F.col("age")) < high))
    aged.createOrReplaceTempView(PEOPLE_IN_RANGE_VIEW)
    return spark.table(PEOPLE_IN_RANGE_VIEW).select(
        "line_id", "id", upper_names(F.col("name")).alias("name"))


def parse_students(lines: DataFrame) -> DataFrame:
    """Tab-delimited ``key<TAB>value`` lines as ``(key int, value string)``;
    every line gives a row."""
    fields = split_fields(F.col("line"), "\t")
    return lines.select(
        int32_value(fields.getItem(0)).alias("key"),
        F.when(F.size(fields) >= 2, fields.getItem(1)).alias("value"))


def student_table_location(spark: SparkSession) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{STUDENT_TABLE}"


def has_student_table(spark: SparkSession) -> bool:
    """Whether the table is in the catalog or, from an earlier session, at its place in the warehouse."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(student_table_location(spark))
    stored = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
    return spark.catalog.tableExists(STUDENT_TABLE) or stored


def load_student_table(lines: DataFrame) -> DataFrame:
    """Create ``stu1`` if absent, append the lines, and return the whole table."""
    spark = lines.sparkSession
    ensure_table(spark, STUDENT_TABLE, STUDENT_COLUMNS, student_table_location(spark))
    parse_students(lines).write.insertInto(STUDENT_TABLE)
    return spark.table(STUDENT_TABLE)


def warehouse_tables(spark: SparkSession) -> DataFrame:
    """Tables of the default database, after making sure ``stu1`` exists."""
    ensure_table(spark, STUDENT_TABLE, STUDENT_COLUMNS, student_table_location(spark))
    return list_tables(spark, "default")
