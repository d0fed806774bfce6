"""Daily price bars from files: the stored replacement for a quote download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAR_SCHEMA = ("symbol string, date date, open double, high double, low double, close double, "
              "adj_close double, volume bigint, fetched_at timestamp")


def load_prices(spark: SparkSession, path: str, symbols: DataFrame, start: str = "2017-01-01",
                end: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Bars of ``symbols`` dated ``start`` to ``end`` (inclusive; today when
    None) from Parquet or CSV files. The date range is pushed to the scan; the
    symbol list is a semi-join Spark broadcasts when it is small."""
    reader = spark.read
    if fmt == "csv":
        reader = reader.schema(BAR_SCHEMA).option("header", "true")
    bars = reader.format(fmt).load(path)
    last = F.lit(end).cast("date") if end else F.current_date()
    kept = bars.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= last))
    return kept.join(symbols.select("symbol"), "symbol", "left_semi")
