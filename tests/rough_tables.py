"""Write a test copy of the sample tables with injected nulls, duplicates and hot keys."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from airtally.sources.schemas import SOURCE_TABLES

NON_NULL_COLUMNS = {
    "kind",
    "rcvd_ts",
    "clndr_dt",
    "clndr_week_start_dt",
    "clndr_week_end_dt",
}
NON_NULL_HISTORY_COLUMNS = {
    "bgid",
    "channel",
    "geography",
    "load_ts",
    "product",
    "spot_length",
    "spot_name",
    "station",
}
UNIQUE_KEYS = {
    "ad_customers": "cust_key",
    "ott_campaigns": "cmpgn_key",
    "audience_requests": "request_key",
}

# To simulate skew, about a third of each table's rows are assigned the most frequent key in these columns.
HOT_KEY_COLUMNS = {
    "tuning_events": ["sbsc_guid_key"],
    "ott_events": ["sbsc_guid_key", "cmpgn_key", "crtv_key"],
    "exposure_history": ["client_id", "bgid"],
    "ad_orders": ["cust_id", "regn_nm"],
    "conversions": ["client_id", "bgid"],
}


def write_dirty_copy(
    source: Path, target: Path, seed: int = 7, null_fraction: float = 0.01
) -> None:
    rng = np.random.default_rng(seed)
    for name in SOURCE_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        if name in HOT_KEY_COLUMNS:
            table = _with_hot_key(table, HOT_KEY_COLUMNS[name], rng)
        non_null_columns = (
            NON_NULL_HISTORY_COLUMNS
            if name == "exposure_history"
            else NON_NULL_COLUMNS | {UNIQUE_KEYS.get(name)}
        )
        for column in table.column_names:
            if column not in non_null_columns:
                table = _overwrite_values(
                    table, column, rng.random(len(table)) < null_fraction, None
                )
        if name not in UNIQUE_KEYS:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.05)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target / f"{name}.parquet"
        )


def _with_hot_key(
    table: pa.Table, columns: list[str], rng: np.random.Generator
) -> pa.Table:
    counts = table.group_by(columns, use_threads=False).aggregate([([], "count_all")])
    keys_by_frequency = (
        counts.sort_by([("count_all", "descending")]).select(columns).to_pylist()
    )
    hot_key = next(
        row for row in keys_by_frequency if not {None, -1, "-1"} & set(row.values())
    )
    mask = rng.random(len(table)) < 1 / 3
    for column, value in hot_key.items():
        table = _overwrite_values(table, column, mask, value)
    return table


def _overwrite_values(
    table: pa.Table, column: str, mask: np.ndarray, value: object
) -> pa.Table:
    values = pc.if_else(mask, pa.scalar(value, table[column].type), table[column])
    return table.set_column(table.column_names.index(column), column, values)
