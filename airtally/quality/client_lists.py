"""Diagnose why a tagged or requested customer number does not resolve to a usable client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.labels import first_matching_label
from airtally.operators.clients import (
    CUSTOMER_REGION_KEY,
    get_customer_keys,
    get_current_master_rows,
)
from airtally.sources.warehouse import Warehouse


def classify_customer_numbers(
    warehouse: Warehouse, customer_numbers: DataFrame
) -> DataFrame:
    """Add ``status`` to each distinct row of ``customer_numbers``: its first failed check, or ``client``.

    Loads silently skip numbers that fail a check, so the requester would get no rows.
    ``no_region_code`` does produce rows, but the partner cannot use them without a client id.
    """
    traffic_rows = get_customer_keys(warehouse).withColumn("in_traffic", F.lit(True))
    master_rows = get_current_master_rows(warehouse).withColumn(
        "in_traffic", F.lit(False)
    )
    in_both = F.col("in_traffic") & F.col("in_master")
    customer_flags = (
        traffic_rows.unionByName(master_rows, allowMissingColumns=True)
        .groupBy(*CUSTOMER_REGION_KEY)
        .agg(
            F.bool_or("in_traffic").alias("in_traffic"),
            F.bool_or(~F.col("in_traffic")).alias("in_master"),
            (F.count("client_id") > 0).alias("has_id"),
        )
        .withColumn("agreed", in_both & F.col("regn_nm").isNotNull())
        .withColumn("usable", F.col("agreed") & F.col("has_id"))
        .groupBy("cust_nbr")
        .agg(
            *(
                F.bool_or(flag).alias(flag)
                for flag in ("in_traffic", "in_master", "agreed", "usable")
            )
        )
    )
    failure_rules = {
        "padded": F.col("cust_nbr") != F.trim("cust_nbr"),
        "no_customer": ~F.col("in_traffic").eqNullSafe(True),
        "no_open_master": ~F.col("in_master"),
        "other_region": ~F.col("agreed"),
        "no_region_code": ~F.col("usable"),
    }
    status = first_matching_label(failure_rules, "client").alias("status")
    return (
        customer_numbers.distinct()
        .join(customer_flags, "cust_nbr", "left")
        .select(*customer_numbers.columns, status)
    )
