"""Schemas for the source tables, the extract table and the partner delivery files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns from ``df`` by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


TUNING_EVENTS = {
    "ad_evnt_key": "bigint",
    "sbsc_guid_key": "bigint",
    "cust_key": "bigint",
    "ord_nbr": "bigint",
    "regn_nm": "string",
    "stn_key": "bigint",
    "spot_key": "bigint",
    "dma_cd_key": "bigint",
    "spot_lgth": "int",
    "ad_evnt_start_dt": "date",
    "ad_evnt_start_ts": "timestamp",
    "ad_tuning_evnt_start_ts": "timestamp",
    "ad_tuning_evnt_end_ts": "timestamp",
    "rcvd_ts": "timestamp",
}

AD_AIRINGS = {
    "ad_evnt_key": "bigint",
    "stn_key": "bigint",
    "ad_evnt_start_dt": "date",
    "syscode": "bigint",
    "rcvd_ts": "timestamp",
}

OTT_EVENTS = {
    "ad_evnt_key": "bigint",
    "sbsc_guid_key": "bigint",
    "cmpgn_key": "bigint",
    "advtsr_key": "bigint",
    "crtv_key": "bigint",
    "site_key": "bigint",
    "site_sctn_key": "bigint",
    "stn_key": "bigint",
    "dma_key": "bigint",
    "evnt_nm": "string",
    "evnt_utc_ts": "timestamp",
    "evnt_utc_dt": "date",
    "evnt_dur": "int",
    "exclude_rec": "int",
    "rcvd_ts": "timestamp",
}

AD_CUSTOMERS = {
    "cust_key": "bigint",
    "cust_id": "bigint",
    "cust_nm": "string",
    "cust_nbr": "string",
    "regn_nm": "string",
}

CUSTOMER_MASTER = {
    "cust_nbr": "string",
    "cust_nm": "string",
    "src_regn_nm": "string",
    "src_cd": "string",
    "eff_end_dt": "date",
}

AD_ORDERS = {
    "ord_nbr": "bigint",
    "regn_nm": "string",
    "cust_id": "bigint",
    "ctrc_nbr": "string",
}

OTT_CAMPAIGNS = {
    "cmpgn_key": "bigint",
    "cmpgn_id": "bigint",
    "cmpgn_nbr": "string",
    "cmpgn_nm": "string",
    "cmpgn_start_ts": "timestamp",
    "cmpgn_end_ts": "timestamp",
    "advtsr_key": "bigint",
}

CRM_RECORDS = {
    "kind": "string",
    "acct_id": "string",
    "acct_nm": "string",
    "eff_end_dt": "string",
    "use_flg": "int",
    "trfc_id": "string",
    "trfc_typ": "string",
    "current_flg": "string",
    "src_del_flg": "int",
    "opp_desc": "string",
    "cust_nbr": "string",
}

AD_CATALOG = {
    "kind": "string",
    "spot_key": "bigint",
    "cust_key": "bigint",
    "spot_ttl": "string",
    "crtv_key": "bigint",
    "crtv_id": "string",
    "crtv_nm": "string",
    "advtsr_key": "bigint",
    "advtsr_id": "bigint",
    "advtsr_xtrn_id": "string",
    "advtsr_nm": "string",
}

SUBSCRIBER_RECORDS = {
    "sbsc_guid_key": "bigint",
    "kind": "string",
    "sia_id": "string",
    "bgid": "string",
    "curr_flg": "string",
    "zip_key": "bigint",
    "eff_start_dt": "date",
    "eff_end_dt": "date",
}

REF_DIMS = {
    "kind": "string",
    "stn_key": "bigint",
    "stn_norm_nm": "string",
    "dma_cd_key": "bigint",
    "dma_cd": "string",
    "syscode_key": "bigint",
    "syscode": "bigint",
    "utc_offst_num": "int",
    "inact_ind": "int",
    "zip_key": "bigint",
    "site_key": "bigint",
    "site_nm": "string",
    "site_sctn_key": "bigint",
    "parsed_dvic_nm": "string",
    "active_ind": "int",
    "eff_end_dt": "date",
    "clndr_dt": "date",
    "clndr_week_start_dt": "date",
    "clndr_week_end_dt": "date",
}

EXTRACT = {
    "campaign": "string",
    "product": "string",
    "channel": "string",
    "client_name": "string",
    "client_id": "string",
    "geography": "string",
    "bgid": "string",
    "station": "string",
    "spot_id": "decimal(38,0)",
    "spot_name": "string",
    "spot_length": "bigint",
    "spot_start_ts_utc": "timestamp",
    "spot_local_utc_offset": "int",
    "viewership_start_ts_utc": "timestamp",
    "ld_seq_nbr": "bigint",
    "process_dt": "date",
    "load_ts": "timestamp",
    "impression_contribution": "decimal(38,6)",
}

# Columns of the partner delivery files, in file order. The header uses the upper-case names.
DELIVERY = {
    "campaign": "string",
    "product": "string",
    "channel": "string",
    "client_name": "string",
    "client_id": "string",
    "geography": "string",
    "bgid": "string",
    "station": "string",
    "spot_id": "decimal(38,0)",
    "spot_name": "string",
    "spot_length": "bigint",
    "spot_start_ts": "string",
    "utc_offset": "int",
    "timestamp": "string",
    "impression_contribution": "decimal(38,6)",
}

CONVERSIONS = {
    "conv_key": "bigint",
    "client_id": "string",
    "bgid": "string",
    "conv_ts": "timestamp",
    "value_cents": "bigint",
    "rcvd_ts": "timestamp",
}

AUDIENCE_REQUESTS = {"request_key": "bigint", "client_id": "string"}

SOURCE_TABLES = {
    "tuning_events": TUNING_EVENTS,
    "ad_airings": AD_AIRINGS,
    "ott_events": OTT_EVENTS,
    "exposure_history": EXTRACT,
    "ad_customers": AD_CUSTOMERS,
    "customer_master": CUSTOMER_MASTER,
    "ad_orders": AD_ORDERS,
    "ott_campaigns": OTT_CAMPAIGNS,
    "crm_records": CRM_RECORDS,
    "ad_catalog": AD_CATALOG,
    "subscriber_records": SUBSCRIBER_RECORDS,
    "ref_dims": REF_DIMS,
    "conversions": CONVERSIONS,
    "audience_requests": AUDIENCE_REQUESTS,
}
