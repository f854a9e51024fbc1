import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.defaults import TRAINING_END
from airtally.models import (
    attention,
    lookalikes,
    order_links,
    queries,
    reach_curve,
    segments,
    station_plan,
    weights,
)
from airtally.sources.warehouse import Warehouse
from tests import builders as make
from tests.builders import (
    at,
    make_df,
    rows,
    seen,
    source,
    stretch,
    make_tuning_event,
    warehouse,
)
from tests.comparison import fetch_rows

LINEAR_VIEWS_SQL = """
SELECT
    ad_evnt_key, sbsc_guid_key,
    bool_and(ad_tuning_evnt_end_ts < ad_evnt_start_ts + to_seconds(spot_lgth)),
    min(ad_evnt_start_ts) < TIMESTAMPTZ '2024-01-22 00:00:00+00'
FROM tuning_events
WHERE sbsc_guid_key <> -1 AND spot_lgth > 0 AND ad_evnt_key IS NOT NULL
  AND ad_evnt_start_ts IS NOT NULL AND ad_tuning_evnt_end_ts IS NOT NULL
GROUP BY ALL
"""
PLAYS_SQL = """
-- uses: plays
SELECT
    sbsc_guid_key, cmpgn_key, crtv_key, evnt_utc_ts, completed IS TRUE,
    evnt_utc_ts < TIMESTAMPTZ '2024-01-22 00:00:00+00'
FROM plays
"""


def compute_gain_over_baseline(predictions_df, examples):
    """Return the relative reduction in MSE compared with always predicting the training base rate."""
    scored_rows = rows(predictions_df)
    assert [row[:-1] for row in scored_rows] == sorted(
        row[:-1] for row in examples if not row[-1]
    )
    label, probability = np.array([row[-2:] for row in scored_rows], dtype=float).T
    assert ((0 <= probability) & (probability <= 1)).all()
    base_rate = np.mean([row[-2] for row in examples if row[-1]])
    return 1 - np.mean((label - probability) ** 2) / np.mean((label - base_rate) ** 2)


def test_tune_away_model_beats_baseline_on_holdout_week(spark, sample_dir):
    assert (
        compute_gain_over_baseline(
            queries.tune_away_model(spark, sample_dir),
            fetch_rows(LINEAR_VIEWS_SQL, sample_dir),
        )
        > 0.04
    )


def test_completion_model_beats_baseline_on_holdout_week(spark, sample_dir):
    assert (
        compute_gain_over_baseline(
            queries.ott_completion_model(spark, sample_dir),
            fetch_rows(PLAYS_SQL, sample_dir),
        )
        > 0.12
    )


def test_tune_away_model_has_no_label_leakage(spark, small_dir):
    events_df = Warehouse.from_folder(spark, small_dir).tuning_events.dropna()
    is_holdout = F.col("ad_evnt_start_ts") >= F.lit(TRAINING_END)
    altered_end_ts = F.when(is_holdout, F.col("ad_evnt_start_ts")).otherwise(
        F.col("ad_tuning_evnt_end_ts")
    )
    altered_df = events_df.union(events_df.where(is_holdout)).withColumn(
        "ad_tuning_evnt_end_ts", altered_end_ts
    )
    before, after = (
        [row[-1] for row in rows(attention.predict_tune_away(df, TRAINING_END))]
        for df in (events_df, altered_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_models_handle_unseen_values_and_single_class_or_empty_training_data(spark):
    unseen_beacon = make.make_beacon(
        evnt_utc_ts=TRAINING_END, site_key=None, site_sctn_key=404, evnt_dur=None
    )
    predictions_df = attention.predict_completion(
        source(spark, "ott_events", [make.make_beacon(), unseen_beacon]), TRAINING_END
    )
    assert rows(predictions_df, "completed", "probability") == [
        (False, pytest.approx(1 / 3))
    ]
    untrained_predictions_df = attention.predict_tune_away(
        source(spark, "tuning_events", [stretch(0, 29.999999)]), at()
    )
    assert rows(untrained_predictions_df) == [(70, 9, True, 0.5)]


def test_segments_have_lower_inertia_than_grouping_by_largest_share(spark, rough_dir):
    actual = np.array(rows(queries.subscriber_viewing_segments(spark, rough_dir)))
    shares, segment_ids = actual[:, 1:5], actual[:, 5]

    def compute_inertia(labels):
        return sum(
            shares[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    share_exprs = ", ".join(
        f"avg((hour(ad_evnt_start_ts) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    views_sql = "SELECT DISTINCT sbsc_guid_key, ad_evnt_start_ts FROM tuning_events WHERE ad_evnt_start_ts IS NOT NULL"
    expected = fetch_rows(
        f"SELECT sbsc_guid_key, {share_exprs} FROM ({views_sql}) WHERE sbsc_guid_key <> -1 GROUP BY 1",
        rough_dir,
    )
    np.testing.assert_allclose(actual[:, :5], sorted(expected))
    assert set(segment_ids) == {0, 1, 2, 3}
    assert len(np.unique(actual[:, 1:], axis=0)) == len(np.unique(shares, axis=0))
    assert compute_inertia(segment_ids) <= 0.9 * compute_inertia(shares.argmax(axis=1))


def test_each_profile_gets_own_segment_when_fewer_profiles_than_segments(spark):
    events = [
        make_tuning_event(sbsc_guid_key=key, ad_evnt_start_ts=at(hours=hours))
        for key, hours in ((1, 0), (2, 1), (3, -12))
    ]
    assert rows(
        segments.assign_viewing_segments(source(spark, "tuning_events", events))
    ) == [
        (1, 0, 0, 1, 0, 0),
        (2, 0, 0, 1, 0, 0),
        (3, 1, 0, 0, 0, 1),
    ]


def test_reach_curve_recovers_power_law_and_requires_two_distinct_exposure_counts(
    spark,
):
    points = [("A", n * n, 3 * n) for n in (3, 5, 40)] + [("B", 7, 2), ("B", 7, 5)]
    campaigns_df = make_df(
        spark, "product string, exposures long, households long", points
    )
    fitted, underdetermined = rows(reach_curve.fit_reach_curves(campaigns_df))
    assert fitted[1:] == pytest.approx((3, 3, 0.5, 3 * math.sqrt(1000)))
    assert underdetermined == ("B", 2, None, None, None)


def test_raked_weights_reproduce_station_totals(spark):
    rng = random.Random(13)
    events = [
        make_tuning_event(
            dma_cd_key=rng.randint(1, 3),
            stn_key=rng.randint(1, 4),
            sbsc_guid_key=rng.choice([9, 9, 8, None]),
        )
        for _ in range(300)
    ]
    events += [
        make_tuning_event(dma_cd_key=4, stn_key=1, sbsc_guid_key=8),
        make_tuning_event(dma_cd_key=1, stn_key=5, sbsc_guid_key=8),
    ]
    households_df = make_df(
        spark, "sbsc_guid_key long, bgid string", [(9, "H1"), (9, "H2"), (8, "-1")]
    )
    weights_df = weights.compute_identified_view_weights(
        source(spark, "tuning_events", events), households_df, passes=2
    )
    weighted_totals = defaultdict(float)
    for _, station, _, identified_views, weight in rows(weights_df):
        weighted_totals[station] += identified_views * weight
    assert weighted_totals == pytest.approx(
        dict(Counter(event["stn_key"] for event in events[:-1]))
    )


def test_station_plan_selects_by_incremental_reach_and_stops_at_zero_gain(spark):
    audiences = {
        (1, 10): [1, 2, 3, 4],
        (1, 11): [1, 2, 3],
        (1, 13): [5, 6],
        (1, 12): [4, 5, 6],
    }
    audiences |= {(2, 10): [1], (2, -1): [2]}
    events = [
        make_tuning_event(dma_cd_key=m, stn_key=s, sbsc_guid_key=key)
        for (m, s), keys in audiences.items()
        for key in keys
    ]
    plan_df = station_plan.plan_stations(
        source(spark, "tuning_events", events * 2), picks=3
    )
    assert rows(plan_df) == [(1, 1, 10, 4, 4), (1, 2, 12, 2, 6), (2, 1, 10, 1, 1)]


def test_order_proposals_recover_missing_and_mistyped_contract_numbers(spark):
    """Use synthetic customers whose campaign runs under their latest contract about 90% of the time."""
    rng = random.Random(14)
    tables = defaultdict(list)
    ground_truth = {}
    for key in range(300):
        contracts = [str(rng.randint(10**8, 10**9 - 1)) for _ in range(4)]
        scenario = ["named", "named", "named", "missing", "mistyped"][key % 5]
        contract = (
            contracts[-1]
            if scenario != "mistyped" and rng.random() < 0.9
            else rng.choice(contracts)
        )
        campaign_number = {
            "named": f"IO-{contract}",
            "missing": "TBD",
            "mistyped": f"IO-{contract[:5]}{contract[6:]}",
        }[scenario]
        ground_truth[key] = (scenario, contract)
        tables["ad_customers"].append(
            make.customer(cust_key=key, cust_id=key, cust_nbr=f"N{key}")
        )
        tables["ad_catalog"].append(
            make.advertiser(advtsr_key=key, advtsr_xtrn_id=f"N{key}")
        )
        for position, order_contract in enumerate([None, "", *contracts]):
            tables["ad_orders"].append(
                make.order(cust_id=key, ord_nbr=position, ctrc_nbr=order_contract)
            )
        tables["ott_campaigns"].append(
            make.campaign(
                cmpgn_key=key, advtsr_key=key, cmpgn_nbr=campaign_number, cmpgn_nm=None
            )
        )

    proposals_df = order_links.propose_orders(warehouse(spark, **tables), proposals=4)
    hits = defaultdict(list)
    probability_sums = defaultdict(float)
    for key, position, contract, probability in rows(
        proposals_df, "cmpgn_key", "proposal", "ctrc_nbr", "probability"
    ):
        probability_sums[key] += probability
        if position == 1:
            hits[ground_truth[key][0]].append(contract == ground_truth[key][1])
    assert {scenario: len(results) for scenario, results in hits.items()} == {
        "missing": 60,
        "mistyped": 60,
    }
    assert np.mean(hits["missing"]) > 0.8
    assert np.mean(hits["mistyped"]) == 1
    assert list(probability_sums.values()) == pytest.approx([1] * 120)


def test_order_proposals_recover_contracts_for_sample_campaigns_with_typos(
    spark, sample_dir
):
    sources = Warehouse.from_folder(spark, sample_dir)
    is_holdout = F.col("cmpgn_key") % 3 == 0
    # Inject a synthetic typo by dropping the third digit of the contract number.
    typo_exprs = {
        column: F.when(
            is_holdout, F.regexp_replace(column, "([0-9]{2})[0-9]([0-9]{4,})", "$1$2")
        ).otherwise(F.col(column))
        for column in ("cmpgn_nbr", "cmpgn_nm")
    }
    sources.campaigns = sources.campaigns.withColumns(typo_exprs)
    proposals_df = order_links.propose_orders(sources, proposals=1)

    ground_truth = fetch_rows(
        "-- uses: repaired_ties\nSELECT * FROM repaired_ties WHERE cmpgn_key % 3 = 0",
        sample_dir,
    )
    correct_proposals = set(
        rows(proposals_df, "cmpgn_key", "cust_key", "ctrc_nbr")
    ) & set(ground_truth)
    assert (
        len(correct_proposals) / len({campaign for campaign, _, _ in ground_truth})
        > 0.9
    )


def test_order_proposals_recover_corrected_contracts_for_draft_campaigns(
    spark, sample_dir
):
    sources = Warehouse.from_folder(spark, sample_dir)
    drafts_df = spark.read.parquet(f"{sample_dir}/campaign_drafts.parquet")
    sources.campaigns = sources.campaigns.drop(
        "advtsr_key", "cmpgn_nbr", "cmpgn_nm"
    ).join(drafts_df, "cmpgn_key")
    ground_truth = set(
        fetch_rows("-- uses: repaired_ties\nSELECT * FROM repaired_ties", sample_dir)
    )
    proposals = set(
        rows(order_links.propose_orders(sources), "cmpgn_key", "cust_key", "ctrc_nbr")
    )
    evaluable_campaigns = {row[0] for row in proposals} & {
        row[0] for row in ground_truth
    }
    assert (
        len({row[0] for row in proposals & ground_truth})
        > 0.85 * len(evaluable_campaigns)
        > 0
    )


@pytest.mark.parametrize("all_markets", [False, True])
def test_lookalikes_match_brute_force_scoring(spark, all_markets):
    rng, top_n = random.Random(15), 12
    features = {
        f"H{n}": (rng.choice("123"), rng.choice("aaabc"), rng.choice([0, 6]))
        for n in range(400)
    }
    audience_sizes = {"A": 1, "B": 30, "C": 330, "D": 396}
    audiences = {
        client: set(rng.sample(sorted(features), size))
        for client, size in audience_sizes.items()
    }

    def make_view(bgid, client):
        market, station, hours = features[bgid]
        return seen(
            at(hours=hours),
            client_id=client,
            bgid=bgid,
            geography=market,
            station=station,
        )

    def compute_score(audience, bgid):
        total = 0
        for index, value in enumerate(features[bgid]):
            base_rate = np.mean([other[index] == value for other in features.values()])
            audience_matches = sum(
                features[member][index] == value for member in audience
            )
            prior = lookalikes.PRIOR_HOUSEHOLDS
            total += math.log(
                (audience_matches + prior * base_rate)
                / (len(audience) + prior)
                / base_rate
            )
        return total

    history = [make_view(bgid, None) for bgid in features] + [
        make.make_exposure(bgid="-1")
    ]
    history += [
        make_view(bgid, client)
        for client, audience in audiences.items()
        for bgid in audience
    ] * 2
    extract_df = source(spark, "exposure_history", history)
    prospects_df = lookalikes.find_lookalike_households(extract_df, top_n, all_markets)
    prospect_rows = rows(prospects_df, "client_id", "prospect_rank", "bgid", "score")
    requests_df = make_df(
        spark, "client_id string", zip(["A", "A", "C", "d", "unknown", None])
    )
    unreached_rows = rows(
        lookalikes.score_unreached(extract_df, requests_df, all_markets),
        "client_id",
        "bgid",
        "score",
    )
    expected_unreached_rows = []
    for client, audience in audiences.items():
        markets = (
            set("123") if all_markets else {features[member][0] for member in audience}
        )
        expected_scores = {
            bgid: compute_score(audience, bgid)
            for bgid in features.keys() - audience
            if features[bgid][0] in markets
        }
        actual_scores = {
            bgid: score
            for client_id, _, bgid, score in prospect_rows
            if client_id == client
        }
        assert list(actual_scores.values()) == pytest.approx(
            sorted(expected_scores.values(), reverse=True)[:top_n]
        )
        assert actual_scores == pytest.approx(
            {bgid: expected_scores[bgid] for bgid in actual_scores}
        )
        expected_unreached_rows += [
            (client, bgid, pytest.approx(expected_scores[bgid]))
            for bgid in sorted(expected_scores)
            if client in "AC"
        ]
    assert unreached_rows == expected_unreached_rows


def test_lookalikes_predict_future_reach_better_than_chance(spark, sample_dir):
    history_df = Warehouse.from_folder(spark, sample_dir).history.where(
        "bgid <> '-1' AND client_id IS NOT NULL"
    )
    train_df = history_df.where("ld_seq_nbr <= 94")
    train_pairs, all_pairs = (
        set(rows(df, "client_id", "bgid")) for df in (train_df, history_df)
    )
    prospects = set(
        rows(
            lookalikes.find_lookalike_households(train_df, top=10), "client_id", "bgid"
        )
    )
    clients, households = map(set, zip(*train_pairs))
    newly_reached = {
        (client, bgid)
        for client, bgid in all_pairs - train_pairs
        if client in clients and bgid in households
    }
    base_rate = len(newly_reached) / (len(clients) * len(households) - len(train_pairs))
    assert not prospects & train_pairs
    assert len(prospects & newly_reached) / len(prospects) > 4 * base_rate


def test_small_top_n_prunes_household_types_but_finds_best_out_of_market_prospect(
    spark, monkeypatch
):
    def make_view(market, station, index, client=None):
        return seen(
            at(),
            client_id=client,
            bgid=f"{market}/{station}/{index}",
            geography=market,
            station=station,
        )

    history = [
        make_view(f"m{m}", f"s{s}", n)
        for m in range(8)
        for s in range(8)
        for n in range(20)
    ]
    history += [
        make_view("m0", "rare", 0, "A"),
        make_view("m0", "s0", 0, "A"),
        make_view("m5", "rare", 0),
    ]
    extract_df = source(spark, "exposure_history", history)
    unreached_rows = rows(
        lookalikes.score_unreached(
            extract_df, make_df(spark, "client_id string", [("A",)])
        ),
        "score",
        "bgid",
    )

    candidate_dfs = []
    original_open_types = lookalikes._open_types
    monkeypatch.setattr(
        lookalikes,
        "_open_types",
        lambda *args: candidate_dfs.append(original_open_types(*args))
        or candidate_dfs[-1],
    )
    prospect_rows = rows(
        lookalikes.find_lookalike_households(extract_df, top=5, all_markets=True),
        "score",
        "bgid",
    )
    assert [score for score, _ in prospect_rows] == [
        score for score, _ in unreached_rows[-5:]
    ]
    assert (
        set(prospect_rows) <= set(unreached_rows)
        and prospect_rows[-1][1] == "m5/rare/0"
    )
    assert rows(candidate_dfs[0], "geography", "station") == [
        ("m0", "s0"),
        ("m5", "rare"),
    ]
