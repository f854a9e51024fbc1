"""Build the rows for one load and conform them to the extract table schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.config import STANDARD_OPTIONS, DateRange, LoadOptions, RunStamp
from airtally.functions.text import parse_digits, truncate_to_width
from airtally.functions.times import in_date_range
from airtally.operators.calendar import get_weekly_date_range
from airtally.operators.clients import (
    distinct_clients,
    get_requested_customer_numbers,
    weekly_clients,
)
from airtally.operators.linear import linear_exposures, build_linear_lookups
from airtally.operators.ott import ott_exposures, build_ott_lookups
from airtally.sources.schemas import EXTRACT, conform_to_schema
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import run_concurrently

# Maximum lengths of the extract's length-limited string columns.
TEXT_WIDTHS = {"campaign": 50, "client_id": 50, "station": 50}


@dataclass(frozen=True)
class Load:
    """The scope of one load. Weekly and on-demand loads differ only in their clients and dates."""

    warehouse: Warehouse
    clients: DataFrame
    dates: DateRange | None
    stamp: RunStamp
    options: LoadOptions = STANDARD_OPTIONS
    # The distinct requested customer numbers; None for a weekly load.
    requested: DataFrame | None = None

    @classmethod
    def weekly(
        cls,
        warehouse: Warehouse,
        stamp: RunStamp,
        options: LoadOptions = STANDARD_OPTIONS,
    ) -> Load:
        """Create a load for CRM-tagged clients, covering the two weeks before the run date's week."""
        clients, dates = run_concurrently(
            warehouse.spark,
            lambda: warehouse.derived(weekly_clients),
            lambda: get_weekly_date_range(warehouse.calendar, stamp.run_date),
        )
        return cls(warehouse, clients, dates, stamp, options)

    @classmethod
    def on_demand(
        cls,
        warehouse: Warehouse,
        entries: DataFrame,
        dates: DateRange,
        stamp: RunStamp,
        options: LoadOptions = STANDARD_OPTIONS,
    ) -> Load:
        """Create a load for clients whose ``cust_nbr`` is in ``entries``, covering ``dates``."""
        customer_numbers = get_requested_customer_numbers(entries)
        return cls(
            warehouse,
            warehouse.derived(distinct_clients, customer_numbers),
            dates,
            stamp,
            options,
            customer_numbers,
        )

    def linear_exposures(self) -> DataFrame:
        """Return the load's distinct linear exposures."""
        events = self.warehouse.tuning_events.where(
            in_date_range("ad_evnt_start_dt", self.dates)
        )
        lookups = build_linear_lookups(self.warehouse, self.clients, self.dates)
        return linear_exposures(events, lookups, self.options)

    def streaming_exposures(self) -> DataFrame:
        """Return the load's distinct streaming-TV exposures."""
        beacons = self.warehouse.beacons.where(in_date_range("evnt_utc_dt", self.dates))
        lookups = build_ott_lookups(self.warehouse, self.clients, self.options)
        return ott_exposures(beacons, lookups, self.options)

    def linear_rows(self) -> DataFrame:
        """Return one extract row per linear exposure."""
        return self._in_layout(self.linear_exposures())

    def streaming_rows(self) -> DataFrame:
        """Return one extract row per streaming-TV exposure, each counted as a full impression."""
        column_exprs = {
            "spot_id": parse_digits("spot_id"),
            "impression_contribution": F.lit(1),
        }
        return self._in_layout(self.streaming_exposures().withColumns(column_exprs))

    def rows(self) -> DataFrame:
        """Union both products' extract rows, keeping any duplicates created by conforming to the schema."""
        linear, streaming = run_concurrently(
            self.warehouse.spark, self.linear_rows, self.streaming_rows
        )
        return linear.unionByName(streaming)

    def _in_layout(self, exposures: DataFrame) -> DataFrame:
        strict = self.options.fail_on_long_text
        column_exprs = {
            name: truncate_to_width(name, width, strict)
            for name, width in TEXT_WIDTHS.items()
        }
        column_exprs["ld_seq_nbr"] = F.lit(self.stamp.sequence)
        column_exprs["process_dt"] = F.lit(self.stamp.run_date)
        column_exprs["load_ts"] = F.lit(self.stamp.load_time)
        return conform_to_schema(exposures.withColumns(column_exprs), EXTRACT)
