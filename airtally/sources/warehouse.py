"""A single access point for the advertising warehouse's source tables."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from copy import copy
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.folders import StagingFolder
from airtally.sources.schemas import SOURCE_TABLES, conform_to_schema, to_ddl
from airtally.sources.workspace import materialize, create_workspace


def _table_property(table: str) -> cached_property[DataFrame]:
    return cached_property(lambda warehouse: warehouse.table(table))


def _filtered_table_property(
    table: str, kind: str, *columns: str
) -> cached_property[DataFrame]:
    return cached_property(
        lambda warehouse: warehouse.table(table)
        .where(F.col("kind") == kind)
        .select(*columns)
    )


class Warehouse:
    """Read-only access to the source tables. Tables with several record types are split by ``kind``.

    Source and derived DataFrames are memoized, so create a new instance to see newly arrived data.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(read_table)
        self._derived: dict[tuple, DataFrame] = {}
        self.workspace: StagingFolder | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Read each table from the Parquet file or folder ``<data_dir>/<table>.parquet``."""

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(to_ddl(SOURCE_TABLES[name])).parquet(
                f"{data_dir}/{name}.parquet"
            )

        return cls(spark, read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Warehouse:
        """Read each table from ``<database>.<table>``, cast to its declared schema."""

        def read_table(name: str) -> DataFrame:
            return conform_to_schema(
                spark.table(f"{database}.{name}"), SOURCE_TABLES[name]
            )

        return cls(spark, read_table)

    def derived(self, build_fn: Callable[..., DataFrame], *args: Hashable) -> DataFrame:
        """Return ``build_fn(self, *args)``, computed once and materialized in the shared folder.

        Spark greatly overestimates the size of a join result, so it would shuffle the events
        before finding out that a lookup is small. A materialized lookup has a known size: Spark
        broadcasts it if it is within the session's broadcast threshold and shuffles it otherwise.
        """
        cache_key = (build_fn, *args)
        if cache_key not in self._derived:
            self._derived[cache_key] = materialize(
                build_fn(self, *args), self.workspace
            )
        return self._derived[cache_key]

    @contextmanager
    def for_one_job(self) -> Iterator[Warehouse]:
        """Yield a warehouse scoped to a job that writes out its result. Data it derives is deleted on exit.

        Nested calls reuse the same warehouse, so all steps of a job share its lookups.
        """
        if self.workspace:
            yield self
            return
        job_warehouse = copy(self)
        job_warehouse._derived = dict(self._derived)
        with create_workspace(self.spark) as job_warehouse.workspace:
            yield job_warehouse

    tuning_events = _table_property("tuning_events")
    airings = _table_property("ad_airings")
    beacons = _table_property("ott_events")
    history = _table_property("exposure_history")
    customers = _table_property("ad_customers")
    customer_master = _table_property("customer_master")
    orders = _table_property("ad_orders")
    campaigns = _table_property("ott_campaigns")
    conversions = _table_property("conversions")
    audience_requests = _table_property("audience_requests")

    accounts = _filtered_table_property(
        "crm_records", "account", "acct_id", "acct_nm", "eff_end_dt", "use_flg"
    )
    traffic_ids = _filtered_table_property(
        "crm_records", "traffic", "acct_id", "trfc_id", "trfc_typ", "current_flg"
    )
    opportunities = _filtered_table_property(
        "crm_records", "opportunity", "acct_id", "src_del_flg", "opp_desc"
    )
    requests = _filtered_table_property("crm_records", "request", "cust_nbr")

    spots = _filtered_table_property(
        "ad_catalog", "spot", "spot_key", "cust_key", "spot_ttl"
    )
    creatives = _filtered_table_property(
        "ad_catalog", "creative", "crtv_key", "crtv_id", "crtv_nm"
    )
    advertisers = _filtered_table_property(
        "ad_catalog",
        "advertiser",
        "advtsr_key",
        "advtsr_id",
        "advtsr_xtrn_id",
        "advtsr_nm",
    )

    addresses = _filtered_table_property(
        "subscriber_records",
        "address",
        "sbsc_guid_key",
        "zip_key",
        "eff_start_dt",
        "eff_end_dt",
    )
    crosswalk = _filtered_table_property(
        "subscriber_records", "crosswalk", "sbsc_guid_key", "sia_id"
    )
    xref = _filtered_table_property(
        "subscriber_records", "xref", "sbsc_guid_key", "sia_id", "bgid", "curr_flg"
    )

    calendar = _filtered_table_property(
        "ref_dims", "calendar", "clndr_dt", "clndr_week_start_dt", "clndr_week_end_dt"
    )
    stations = _filtered_table_property(
        "ref_dims", "station", "stn_key", "stn_norm_nm", "eff_end_dt"
    )
    markets = _filtered_table_property("ref_dims", "market", "dma_cd_key", "dma_cd")
    zones = _filtered_table_property(
        "ref_dims",
        "zone",
        "syscode_key",
        "syscode",
        "utc_offst_num",
        "inact_ind",
        "eff_end_dt",
    )
    zip_markets = _filtered_table_property(
        "ref_dims", "zip_market", "zip_key", "dma_cd_key", "eff_end_dt"
    )
    zip_zones = _filtered_table_property(
        "ref_dims", "zip_zone", "zip_key", "syscode_key", "eff_end_dt"
    )
    sites = _filtered_table_property("ref_dims", "site", "site_key", "site_nm")
    sections = _filtered_table_property(
        "ref_dims", "section", "site_sctn_key", "parsed_dvic_nm", "active_ind"
    )
