"""Timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: 'T' separator, optional fraction, zone required (Z or +hh:mm).
RFC3339 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_rfc3339(text: Column) -> Column:
    """UTC timestamp of RFC 3339 text; anything else (a space separator, no zone) is NULL."""
    return F.when(text.rlike(RFC3339), text.try_cast("timestamp"))
