"""Propose orders for campaigns whose contract number is missing or mistyped.

A campaign can only match a contract of its own customer. Candidates are scored on two signals:

* the contract's prior probability, learned from already matched campaigns using its share of the
  customer's orders, whether it is the newest, and how many other campaigns use it;
* the edit distance between a number in the campaign's text and the contract number.

The prior is independent of the campaign, and edit distance affects only a few close matches. The
top proposals are therefore exact without a per-customer cross join of campaigns and contracts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.algorithms.containment import join_on_substring
from airtally.algorithms.near_text import join_on_edit_distance
from airtally.algorithms.spreading import join_summary
from airtally.config import REPAIRED_MATCH
from airtally.models.logistic import fit_logistic
from airtally.operators.campaigns import (
    CAMPAIGN_TEXT_COLUMNS,
    get_campaign_candidates,
    get_customer_orders,
)
from airtally.sources.warehouse import Warehouse
from airtally.sources.workspace import materialize, run_concurrently

# A token with at least four consecutive digits is a candidate contract number.
_CONTRACT_NUMBER_PATTERN = r"(?<![0-9a-z])[0-9a-z]*?[0-9]{4}[0-9a-z]*"
_MAX_EDIT_DISTANCE = 2

_CONTRACT_KEY = ["cust_nbr", "cust_key", "ctrc_nbr"]
_FEATURES = ("order_share", "is_newest", "other_uses")


def propose_orders(
    warehouse: Warehouse, proposals: int = 3, odds_per_edit: float = 20.0
) -> DataFrame:
    """Return the most likely contracts for each unmatched campaign, each with its latest order.

    Only literal contract numbers count as matches here, so campaigns that the load matches through
    an empty number or a wildcard also get proposals. ``probability`` is normalized over all of the
    customer's contracts, ``distance`` is null for proposals without a fuzzy text match, and each
    edit makes a contract ``odds_per_edit`` times less likely.
    """
    orders = get_customer_orders(warehouse, REPAIRED_MATCH, "ord_nbr")
    contract_aggs = (F.count("*").alias("orders"), F.max("ord_nbr").alias("ord_nbr"))
    campaigns, contracts = run_concurrently(
        warehouse.spark,
        lambda: materialize(get_campaign_candidates(warehouse, REPAIRED_MATCH)),
        lambda: materialize(
            orders.groupBy(*_CONTRACT_KEY, "regn_nm").agg(*contract_aggs)
        ),
    )
    links = join_on_substring(
        campaigns,
        contracts,
        "cust_nbr",
        CAMPAIGN_TEXT_COLUMNS,
        "ctrc_nbr",
        wildcards=False,
    )
    links = materialize(links.select("cmpgn_key", *_CONTRACT_KEY))
    contracts = materialize(_with_prior(contracts, links))
    unmatched = campaigns.join(links, "cmpgn_key", "left_anti")

    boost = F.coalesce(
        F.pow(F.lit(odds_per_edit), _MAX_EDIT_DISTANCE + 1 - F.col("distance")),
        F.lit(1.0),
    )
    top_contracts = _top_n_per_group(
        contracts, "cust_nbr", F.col("prior"), proposals
    ).drop("proposal")
    candidates = (
        _fuzzy_match_contracts(unmatched, contracts)
        .unionByName(
            join_summary(unmatched, top_contracts, ["cust_nbr"]),
            allowMissingColumns=True,
        )
        .groupBy("cmpgn_key", *contracts.columns)
        .agg(F.min("distance").alias("distance"))
        .withColumn("weight", F.col("prior") * boost)
    )
    scored = _with_probability(candidates, unmatched, contracts)
    return _top_n_per_group(scored, "cmpgn_key", F.col("weight"), proposals).select(
        "cmpgn_key",
        "proposal",
        "cust_key",
        "regn_nm",
        "ord_nbr",
        "ctrc_nbr",
        "distance",
        "probability",
    )


def _with_prior(contracts: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``prior``, the estimated probability that a customer's campaign belongs to the contract."""
    usage_counts = links.groupBy(*_CONTRACT_KEY).agg(F.count("*").alias("uses"))
    contract_usage = contracts.join(usage_counts, _CONTRACT_KEY, "left").fillna(
        0, ["uses"]
    )
    customer_stats = contract_usage.groupBy("cust_nbr").agg(
        F.sum("orders").alias("all_orders"),
        F.sum("uses").alias("all_uses"),
        F.max("ord_nbr").alias("newest"),
    )
    contract_features = join_summary(
        contract_usage, customer_stats, ["cust_nbr"]
    ).withColumns(
        {
            "order_share": F.log(F.col("orders") / F.col("all_orders")),
            "is_newest": F.col("ord_nbr").eqNullSafe(F.col("newest")),
        }
    )
    # Represent all pairs of a contract and its customer's matched campaigns as two weighted rows,
    # one positive and one negative. Positives exclude their own use to avoid target leakage.
    outcomes = F.expr(
        "stack(2, true, uses, log1p(uses - 1), false, all_uses - uses, log1p(uses))"
    )
    examples = contract_features.select(
        "*", outcomes.alias("chosen", "campaigns", "other_uses")
    )
    model = fit_logistic(
        materialize(examples.where("campaigns > 0")), "chosen", _FEATURES, "campaigns"
    )
    return contract_features.withColumn("other_uses", F.log1p("uses")).select(
        *contracts.columns, model.probability().alias("prior")
    )


def _fuzzy_match_contracts(campaigns: DataFrame, contracts: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", *CAMPAIGN_TEXT_COLUMNS))
    candidate_numbers = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_CONTRACT_NUMBER_PATTERN), 0)
    )
    tokens = campaigns.select(
        "cmpgn_key", "cust_nbr", F.explode(candidate_numbers).alias("typed")
    )
    normalized_contracts = contracts.withColumn("booked", F.lower("ctrc_nbr"))
    matches = join_on_edit_distance(
        tokens.drop("cmpgn_key").distinct(),
        normalized_contracts,
        "typed",
        "booked",
        _MAX_EDIT_DISTANCE,
        ["cust_nbr"],
    )
    return tokens.join(matches, ["cust_nbr", "typed"])


def _with_probability(
    candidates: DataFrame, campaigns: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Add ``probability``, normalizing by each campaign's total of customer priors and boosts."""
    prior_totals = contracts.groupBy("cust_nbr").agg(F.sum("prior").alias("mass"))
    weight_totals = (
        join_summary(campaigns, prior_totals, ["cust_nbr"])
        .select("cmpgn_key", "mass")
        .union(candidates.select("cmpgn_key", F.col("weight") - F.col("prior")))
        .groupBy("cmpgn_key")
        .agg(F.sum("mass").alias("mass"))
    )
    probability = F.least(F.col("weight") / F.col("mass"), F.lit(1.0))
    return candidates.join(weight_totals, "cmpgn_key").withColumn(
        "probability", probability
    )


def _top_n_per_group(
    df: DataFrame, group_column: str, score: Column, n: int
) -> DataFrame:
    rank_window = Window.partitionBy(group_column).orderBy(
        score.desc(), "cust_key", "ctrc_nbr"
    )
    return df.withColumn("proposal", F.row_number().over(rank_window)).where(
        F.col("proposal") <= n
    )
