"""Tests that approximate results match the exact results within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

from pyspark.sql import functions as F

from airtally.operators.history import deduplicate_exposures
from airtally.reports import sketches
from tests.builders import (
    at,
    make_beacon,
    make_exposure,
    rows,
    seen,
    source,
    stretch,
    make_tuning_event,
    values,
)


def assert_close(estimate, exact, scale):
    assert abs(estimate - exact) <= max(0.05 * scale, 3)


def test_reach_rollup_is_within_five_percent(spark):
    rng = random.Random(10)
    views = [
        ("big", rng.randint(0, 11), f"H{rng.randint(0, 40_000)}") for _ in range(60_000)
    ]
    views += [
        ("small", 3, ""),
        ("small", 4, "H1"),
        ("small", 5, "H1"),
        ("small", 5, "H1"),
    ]
    first_day = {"big": at().date(), "small": at(days=3).date()}
    exact_households = defaultdict(set)
    for client, offset, bgid in views:
        day = at(days=offset).date()
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day[client]),
        ):
            exact_households[(client, *period)].add(bgid)

    history = [
        seen(at(days=offset), client_id=client, bgid=bgid)
        for client, offset, bgid in views
    ]
    history += [seen(None), make_exposure(bgid="-1"), make_exposure(client_id=None)]
    daily_sketches = sketches.build_daily_reach_sketches(
        source(spark, "exposure_history", history)
    )
    assert daily_sketches.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = {
        row[:3]: row[3] for row in rows(sketches.estimate_reach_rollup(daily_sketches))
    }
    assert estimates.keys() == exact_households.keys()
    for period, households in exact_households.items():
        assert estimates[period] >= 1
        assert_close(estimates[period], len(households), len(households))


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark):
    rng = random.Random(11)
    samples = [(1, 30, int(rng.gauss(0, 3000))) for _ in range(30_000)]
    samples += [(1, -7, rng.randint(0, 50)) for _ in range(200)] + [(2, 15, 4)]
    exact_contributions = defaultdict(list)
    for station, length, seconds in samples:
        exact_contributions[station, length].append(
            (Decimal(seconds) / length).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        )

    events = [
        stretch(0, seconds, stn_key=station, spot_lgth=length)
        for station, length, seconds in samples
    ]
    events += [
        make_tuning_event(stn_key=None),
        make_tuning_event(spot_lgth=0),
        make_tuning_event(ad_tuning_evnt_end_ts=None),
    ]
    quantiles = rows(
        sketches.estimate_contribution_quantiles(source(spark, "tuning_events", events))
    )
    assert len(quantiles) == 6 * len(exact_contributions)
    for station, length, percentile, count, contribution in quantiles:
        sorted_values = sorted(exact_contributions[station, length])
        min_rank = bisect_left(sorted_values, contribution) + 1
        max_rank = bisect_right(sorted_values, contribution)
        assert count == len(sorted_values)
        assert min_rank <= max_rank
        assert (
            min_rank - count / 100 - 1
            <= count * percentile / 100
            <= max_rank + count / 100 + 1
        )


def test_finds_heavy_hitter_subscribers_in_long_tail_data(spark):
    keys = [1] * 30_000 + [2] * 250 + [3] * 90 + list(range(100, 70_000))
    random.Random(12).shuffle(keys)
    beacons = [make_beacon(sbsc_guid_key=key) for key in keys + [-1] * 900] + [
        make_beacon(evnt_nm="click")
    ] * 900
    heavy_hitters = rows(
        sketches.find_heavy_subscribers(
            source(spark, "ott_events", beacons).coalesce(2)
        )
    )
    assert [key for key, _, _ in heavy_hitters] == [1, 2]
    exact_counts = Counter(keys)
    for key, estimate, total in heavy_hitters:
        assert total == len(keys)
        assert abs(estimate - exact_counts[key]) <= total / 1000


def test_station_overlap_error_is_within_five_percent_of_union_size(spark):
    audiences = {
        -1: range(3),
        1: range(50_000),
        2: range(30_000, 70_000),
        3: range(90_000, 90_500),
        4: range(2, 900),
    }
    events = [
        make_tuning_event(stn_key=station, sbsc_guid_key=key)
        for station, keys in audiences.items()
        for key in keys
    ]
    events += [
        make_tuning_event(stn_key=None),
        make_tuning_event(stn_key=5, sbsc_guid_key=-1),
    ]
    estimates = rows(
        sketches.estimate_station_overlap(source(spark, "tuning_events", events))
    )
    assert [row[:2] for row in estimates] == list(combinations(audiences, 2))
    for a, b, union_estimate, intersection_estimate in estimates:
        union_size = len({*audiences[a], *audiences[b]})
        assert 0 <= intersection_estimate <= union_estimate
        assert_close(union_estimate, union_size, union_size)
        assert_close(
            intersection_estimate,
            len(audiences[a]) + len(audiences[b]) - union_size,
            union_size,
        )


def test_panel_is_deterministic_ten_percent_sample_of_whole_households(spark):
    num_households = 5000
    history = [
        make_exposure(bgid=f"H{n}", spot_id=spot)
        for n in range(num_households)
        for spot in range(1 + n % 3)
    ]
    extract = source(
        spark, "exposure_history", history * 2 + [make_exposure(bgid="-1")]
    )
    panel = sketches.sample_household_panel(extract)
    sampled_bgids = set(values(panel, "bgid"))
    assert abs(len(sampled_bgids) - num_households / 10) <= 1.5 * math.sqrt(
        num_households
    )
    assert rows(panel) == [
        row for row in rows(deduplicate_exposures(extract)) if row[3] in sampled_bgids
    ]

    other_week = source(
        spark,
        "exposure_history",
        [seen(at(days=9), bgid=f"H{n}") for n in range(0, num_households, 2)],
    )
    assert set(values(sketches.sample_household_panel(other_week), "bgid")) == {
        bgid for bgid in sampled_bgids if int(bgid[1:]) % 2 == 0
    }
