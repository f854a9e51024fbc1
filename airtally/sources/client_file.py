"""Client list for an on-demand load: a UTF-8 text file with one customer number per line.

Entries are read verbatim, without trimming whitespace. An entry may be double-quoted, as in
CSV, and must be if it contains a quote or a line break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.csv_format import read_options, write_options
from airtally.sources.folders import StagingFolder
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import create_workspace


def read_client_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a client list file, or a folder of them, into a single ``cust_nbr`` column."""
    # Use carriage return as the field delimiter so both CRLF and LF line endings work.
    options = read_options() | {"sep": "\r"}
    return spark.read.schema("cust_nbr string").options(**options).csv(path).dropna()


def export_requests(warehouse: Warehouse) -> str:
    """Write the customer numbers requested in the CRM as client lists in the shared folder; return the path."""
    path = StagingFolder.inside(
        warehouse.workspace or create_workspace(warehouse.spark), "clients-"
    ).path
    warehouse.requests.dropna().write.options(**write_options()).csv(path)
    return path
