"""Column expressions that assign labels from ordered rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. A null condition does not match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in rules.items()),
        F.lit(default),
    )


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all matching rules in order, or null if none match."""
    labels = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in rules.items())
    )
    return F.nullif(labels, F.lit(""))
