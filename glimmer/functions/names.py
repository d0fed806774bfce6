"""Gallery file names: which names are accepted and how they map to store keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted gallery image names: ASCII letters, digits and underscores, then a
# literal ".jpg" (case-sensitive).
IMAGE_NAME_PATTERN = r"^[0-9A-Za-z_]*\.jpg\z"

# Characters kept verbatim in exported file names; every other one becomes '_'.
SAFE_NAME_CHARS = r"[^0-9A-Za-z_.]"


def base_name(path: Column) -> Column:
    """The last path segment of a file path or URI."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parent_name(path: Column) -> Column:
    """The folder that holds a file (last but one path segment)."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def safe_file_name(text: Column) -> Column:
    """Replace every character outside ``[0-9A-Za-z_.]`` with ``_``."""
    return F.regexp_replace(text, SAFE_NAME_CHARS, "_")
