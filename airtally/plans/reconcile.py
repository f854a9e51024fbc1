"""Row-level reconciliation of delivered files against the extract table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.shares import total_share
from airtally.operators.history import format_for_delivery
from airtally.sources.delivery_files import BAD_RECORD_COLUMN, read_delivery_permissive
from airtally.sources.folders import Folder
from airtally.sources.schemas import DELIVERY
from airtally.sources.table import Table
from airtally.sources.workspace import materialize


def bad_records_table(folder: Folder) -> Table:
    """Return the quarantine table for ``reconcile``, which stores raw malformed records by load."""
    return Table(
        folder, {BAD_RECORD_COLUMN: "string", "ld_seq_nbr": "bigint"}, ["ld_seq_nbr"]
    )


def reconcile(
    extract: DataFrame, deliveries: Mapping[int, Folder], quarantine: Table
) -> DataFrame:
    """Compare the delivery of each sequence with its load; return one row of counts per sequence.

    Rows are compared as multisets, so missing or extra duplicates are detected. Malformed records
    are written to ``quarantine``. An unexpected header raises ``HeaderMismatchError``.
    """
    expected = format_for_delivery(
        extract.where(F.col("ld_seq_nbr").isin(*deliveries)), "ld_seq_nbr"
    )
    # Gzip files are not splittable, so parse them once and materialize as Parquet for later steps.
    records = materialize(
        reduce(
            DataFrame.unionByName,
            (
                _read_load_records(sequence, folder)
                for sequence, folder in deliveries.items()
            ),
            expected.limit(0).withColumn(BAD_RECORD_COLUMN, F.lit(None).cast("string")),
        )
    )
    is_malformed = F.col(BAD_RECORD_COLUMN).isNotNull()
    snapshot = quarantine.snapshot()
    quarantine.commit(
        snapshot,
        add=quarantine.stage(records.where(is_malformed)),
        drop=snapshot.where(lambda part: part["ld_seq_nbr"] in deliveries),
    )

    origin = F.when(is_malformed, "bad").otherwise("file")
    combined = records.withColumn("origin", origin).drop(BAD_RECORD_COLUMN)
    combined = combined.unionByName(expected.withColumn("origin", F.lit("table")))
    row_counts = combined.groupBy("ld_seq_nbr", *DELIVERY).agg(
        *(
            F.count_if(F.col("origin") == side).alias(side)
            for side in ("table", "file", "bad")
        )
    )
    return row_counts.groupBy("ld_seq_nbr").agg(
        F.sum("table").alias("table_rows"),
        F.sum("file").alias("file_rows"),
        F.sum("bad").alias("bad_records"),
        _surplus_row_count("table", "file").alias("missing_rows"),
        _surplus_row_count("file", "table").alias("extra_rows"),
        total_share(F.col("impression_contribution") * F.col("file")).alias(
            "file_contribution"
        ),
    )


def _read_load_records(sequence: int, delivery: Folder) -> DataFrame:
    return read_delivery_permissive(delivery).withColumn(
        "ld_seq_nbr", F.lit(sequence).cast("bigint")
    )


def _surplus_row_count(count_col: str, other_count_col: str) -> Column:
    return F.sum(F.greatest(F.col(count_col) - F.col(other_count_col), F.lit(0)))
