"""Checksums for testing table equality without a row-by-row comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def multiset_digest(column: Column | str) -> Column:
    """Aggregate a string column into an order-independent checksum of its values, including duplicates."""
    return F.concat_ws(
        ":", F.count(column), F.sum(F.xxhash64(column).cast("decimal(20,0)"))
    )
