"""Test data builders. Default rows are complete and have matching join keys; tests override fields as needed."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.sources.schemas import SOURCE_TABLES, to_ddl
from airtally.sources.warehouse import Warehouse

OPEN_END_DATE = date(2099, 12, 31)
CLOSED_END_DATE = date(2020, 12, 31)
EVENT_DAY = date(2024, 1, 10)
NOON = datetime(2024, 1, 10, 12, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return a timestamp offset from noon on the event day."""
    return NOON + timedelta(**offset)


def make_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, arrow_schema))


def source(spark: SparkSession, table: str, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, to_ddl(SOURCE_TABLES[table]), records)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples with UTC timestamps, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(rows(df, *columns))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit, so use only keys the session does not set."""
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)


def make_tuning_event(**overrides) -> dict:
    keys = dict(
        ad_evnt_key=70,
        sbsc_guid_key=9,
        cust_key=1,
        ord_nbr=20,
        regn_nm="NORTH",
        stn_key=4,
    )
    spot_fields = dict(
        spot_key=30,
        dma_cd_key=5,
        spot_lgth=30,
        ad_evnt_start_dt=EVENT_DAY,
        ad_evnt_start_ts=NOON,
    )
    time_fields = dict(
        ad_tuning_evnt_start_ts=NOON,
        ad_tuning_evnt_end_ts=at(seconds=15),
        rcvd_ts=at(hours=1),
    )
    return keys | spot_fields | time_fields | overrides


def stretch(start: float, end: float, **overrides) -> dict:
    """Build a tuning event from ``start`` to ``end`` seconds after noon."""
    return make_tuning_event(
        ad_tuning_evnt_start_ts=at(seconds=start),
        ad_tuning_evnt_end_ts=at(seconds=end),
        **overrides,
    )


def make_airing(**overrides) -> dict:
    return (
        dict(
            ad_evnt_key=70,
            stn_key=4,
            ad_evnt_start_dt=EVENT_DAY,
            syscode=600,
            rcvd_ts=NOON,
        )
        | overrides
    )


def make_beacon(**overrides) -> dict:
    keys = dict(
        ad_evnt_key=80, sbsc_guid_key=9, cmpgn_key=40, advtsr_key=50, crtv_key=60
    )
    placement_fields = dict(site_key=7, site_sctn_key=8, stn_key=4, dma_key=5)
    event_fields = dict(
        evnt_nm="defaultImpression",
        evnt_utc_ts=NOON,
        evnt_utc_dt=EVENT_DAY,
        evnt_dur=15,
    )
    return (
        keys
        | placement_fields
        | event_fields
        | dict(exclude_rec=0, rcvd_ts=at(hours=1))
        | overrides
    )


def make_exposure(**overrides) -> dict:
    campaign_fields = dict(
        campaign="C1",
        product="LINEAR",
        channel="CLASSIC",
        client_name="Acme",
        client_id="A",
    )
    spot_fields = dict(
        geography="501",
        bgid="H1",
        station="NEWS",
        spot_id=1,
        spot_name="Sale",
        spot_length=30,
    )
    time_fields = dict(
        spot_start_ts_utc=NOON, spot_local_utc_offset=-6, viewership_start_ts_utc=NOON
    )
    load_fields = dict(ld_seq_nbr=1, process_dt=date(2024, 1, 17), load_ts=at(days=7))
    return (
        campaign_fields
        | spot_fields
        | time_fields
        | load_fields
        | dict(impression_contribution=Decimal(1))
        | overrides
    )


def seen(view_time: datetime | None, **overrides) -> dict:
    """Build an exposure row viewed at ``view_time``."""
    return make_exposure(viewership_start_ts_utc=view_time, **overrides)


def make_conversion(conversion_time: datetime | None = NOON, **overrides) -> dict:
    return (
        dict(
            conv_key=1,
            client_id="A",
            bgid="H1",
            conv_ts=conversion_time,
            value_cents=None,
            rcvd_ts=at(days=9),
        )
        | overrides
    )


def customer(**overrides) -> dict:
    return (
        dict(cust_key=1, cust_id=11, cust_nm="Acme", cust_nbr="1001", regn_nm="NORTH")
        | overrides
    )


def master(**overrides) -> dict:
    return (
        dict(
            cust_nbr="1001",
            cust_nm="Acme Inc",
            src_regn_nm="NORTH",
            src_cd="NO",
            eff_end_dt=OPEN_END_DATE,
        )
        | overrides
    )


def order(**overrides) -> dict:
    return dict(ord_nbr=20, regn_nm="NORTH", cust_id=11, ctrc_nbr="555001") | overrides


def campaign(**overrides) -> dict:
    identifiers = dict(
        cmpgn_key=40,
        cmpgn_id=9040,
        cmpgn_nbr="IO-555001",
        cmpgn_nm="Spring",
        advtsr_key=50,
    )
    return (
        identifiers
        | dict(cmpgn_start_ts=at(days=-5), cmpgn_end_ts=at(days=5))
        | overrides
    )


def advertiser(**overrides) -> dict:
    identifiers = dict(advtsr_xtrn_id="(Acme_1001)", advtsr_nm="Acme")
    return (
        dict(kind="advertiser", advtsr_key=50, advtsr_id=850) | identifiers | overrides
    )


def account(**overrides) -> dict:
    return (
        dict(
            kind="account",
            acct_id="A1",
            acct_nm="Acme",
            eff_end_dt="2099-12-31",
            use_flg=1,
        )
        | overrides
    )


def traffic(**overrides) -> dict:
    return (
        dict(
            kind="traffic",
            acct_id="A1",
            trfc_id="1001",
            trfc_typ="Account",
            current_flg="Y",
        )
        | overrides
    )


def opportunity(**overrides) -> dict:
    return (
        dict(
            kind="opportunity",
            acct_id="A1",
            src_del_flg=0,
            opp_desc="Q1 #SiteAttribution",
        )
        | overrides
    )


def xref(**overrides) -> dict:
    return (
        dict(kind="xref", sbsc_guid_key=9, sia_id="S9", bgid="H9", curr_flg="Y")
        | overrides
    )


def crosswalk(**overrides) -> dict:
    return dict(kind="crosswalk", sbsc_guid_key=9, sia_id="S9") | overrides


def address(**overrides) -> dict:
    return (
        dict(
            kind="address",
            sbsc_guid_key=9,
            zip_key=3,
            eff_start_dt=CLOSED_END_DATE,
            eff_end_dt=OPEN_END_DATE,
        )
        | overrides
    )


def zone(**overrides) -> dict:
    return (
        dict(
            kind="zone",
            syscode_key=6,
            syscode=600,
            utc_offst_num=-6,
            inact_ind=0,
            eff_end_dt=OPEN_END_DATE,
        )
        | overrides
    )


def make_calendar_day(day: date, **overrides) -> dict:
    monday = day - timedelta(day.weekday())
    week_fields = dict(
        clndr_week_start_dt=monday, clndr_week_end_dt=monday + timedelta(6)
    )
    return dict(kind="calendar", clndr_dt=day) | week_fields | overrides


def make_minimal_tables() -> dict[str, list[dict]]:
    """Build tables in which one tuning event and one beacon each produce exactly one exposure."""
    return {
        "tuning_events": [make_tuning_event()],
        "ad_airings": [make_airing()],
        "ott_events": [make_beacon()],
        "exposure_history": [make_exposure()],
        "ad_customers": [customer()],
        "customer_master": [master()],
        "ad_orders": [order()],
        "ott_campaigns": [campaign()],
        "crm_records": [
            account(),
            traffic(),
            opportunity(),
            dict(kind="request", cust_nbr="1001"),
        ],
        "ad_catalog": [
            dict(kind="spot", spot_key=30, cust_key=1, spot_ttl="Big Sale"),
            dict(kind="creative", crtv_key=60, crtv_id="0077", crtv_nm="Teaser"),
            advertiser(),
        ],
        "subscriber_records": [address(), crosswalk(), xref()],
        "ref_dims": [
            *(
                make_calendar_day(date(2023, 12, 18) + timedelta(day))
                for day in range(49)
            ),
            dict(
                kind="station", stn_key=4, stn_norm_nm="NEWS", eff_end_dt=OPEN_END_DATE
            ),
            dict(kind="market", dma_cd_key=5, dma_cd="501"),
            zone(),
            dict(kind="zip_market", zip_key=3, dma_cd_key=5, eff_end_dt=OPEN_END_DATE),
            dict(kind="zip_zone", zip_key=3, syscode_key=6, eff_end_dt=OPEN_END_DATE),
            dict(kind="site", site_key=7, site_nm="Movies"),
            dict(kind="section", site_sctn_key=8, parsed_dvic_nm="Stick", active_ind=1),
        ],
    }


def warehouse(
    spark: SparkSession,
    plus: dict[str, list[dict]] | None = None,
    **overrides: list[dict],
) -> Warehouse:
    """Build a warehouse from ``make_minimal_tables``. ``overrides`` replaces tables and ``plus`` appends rows."""
    tables = make_minimal_tables() | overrides
    return Warehouse(
        spark,
        lambda name: source(spark, name, tables[name] + (plus or {}).get(name, [])),
    )
