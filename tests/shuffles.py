"""Helpers for inspecting which columns are shuffled in a job's physical plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout
from threading import Lock

from pyspark.sql import DataFrame

from airtally.sources.table import Table

_explain_lock = Lock()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan of ``df``."""
    with _explain_lock, redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def track_write_shuffles(table: Table) -> list[set[str]]:
    """Patch ``table.stage`` and return a list that accumulates ``get_shuffled_columns`` for each subsequent call."""
    shuffles, original_stage = [], table.stage

    def stage_with_tracking(df: DataFrame, **options):
        shuffles.extend(get_shuffled_columns(df))
        return original_stage(df, **options)

    table.stage = stage_with_tracking
    return shuffles
