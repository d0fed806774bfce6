"""Text and byte helpers: hex transport, page slicing, upper-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hex(content: Column) -> Column:
    """Bytes as lower-case hex, two digits per byte, no separators."""
    return F.lower(F.hex(content))


def from_hex(text: Column) -> Column:
    """Hex text back to bytes (either case); NULL for text that is not hex."""
    return F.try_to_binary(text, F.lit("hex"))


def upper_names(name: Column) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(name)


def extract_between(html: Column, marker: str, offset: int, end: str) -> Column:
    """Cut text out of a page.

    Let ``p`` be where the first ``marker`` starts (characters, 0-based); the
    slice starts at ``p + offset`` and stops where the first ``end`` that begins
    at or after the start begins. NULL when the marker or the end tag is
    missing. The text is returned unchanged.
    """
    found = F.locate(marker, html)             # 1-based, 0 when missing
    start = found + F.lit(offset)              # 1-based start of the slice
    stop = F.call_function("locate", F.lit(end), html, start)
    return F.when((found > 0) & (stop > 0),
                  F.call_function("substring", html, start, stop - start))
