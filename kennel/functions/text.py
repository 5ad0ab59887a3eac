"""Text column helpers built from Spark's JVM-side string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space of any kind: spaces, tabs, line breaks.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks, unlike F.trim)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def fold_email(col: Column) -> Column:
    """E-mail compared ignoring case and surrounding white space."""
    return F.lower(strip_space(col))
