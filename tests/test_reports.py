"""Unit tests for the reports, using small inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from airtally.reports import (
    delivery,
    duplication,
    journeys,
    linear_viewing,
    reach,
    streaming_viewing,
)
from tests.builders import (
    make_airing,
    at,
    make_beacon,
    campaign,
    make_exposure,
    make_df,
    rows,
    seen,
    source,
    stretch,
    make_tuning_event,
)

OTT = "STREAMING_TV"


@pytest.fixture
def extract(spark):
    return lambda records: source(spark, "exposure_history", records)


def test_reach_deduplicates_exposures_and_excludes_unknown_households(extract):
    history = extract(
        [
            seen(at()),
            seen(at(), ld_seq_nbr=2, geography="502"),
            seen(at(hours=1)),
            seen(None),
            make_exposure(bgid="H2"),
        ]
        + [make_exposure(bgid="-1"), make_exposure(client_id=None)]
    )
    assert rows(reach.compute_campaign_reach(history)) == [
        ("A", "LINEAR", "C1", 4, 2, 1, 2.0, at(), at(hours=1))
    ]
    assert rows(reach.compute_frequency_distribution(history)) == [
        ("A", 1, 1, 2, 0.25),
        ("A", 3, 1, 1, 0.75),
    ]


def test_incremental_reach_is_null_without_linear_households(extract):
    history = [
        make_exposure(),
        make_exposure(product=OTT),
        make_exposure(bgid="H2"),
        make_exposure(bgid="H3", product=OTT),
    ]
    history += [
        make_exposure(client_id="B", product=OTT),
        make_exposure(client_id="C", product="RADIO"),
    ]
    assert rows(reach.compute_product_overlap(extract(history))) == [
        ("A", 1, 1, 1, 0.5),
        ("B", 0, 1, 0, None),
    ]


def test_rolling_reach_includes_current_and_six_preceding_days(extract):
    household_days = [("H1", 0), ("H1", 2), ("H2", 8), ("H3", 9), ("H1", 15)]
    daily_reach = reach.compute_daily_reach(
        extract(
            [seen(at(days=day), bgid=bgid) for bgid, day in household_days]
            + [seen(None)]
        )
    )
    assert [(row[1].day, *row[2:]) for row in rows(daily_reach)] == [
        (10, 1, 1, 1, 1),
        (12, 1, 0, 1, 1),
        (18, 1, 1, 2, 2),
        (19, 1, 1, 3, 2),
        (25, 1, 0, 3, 2),
    ]


def test_audience_overlap_includes_disjoint_pairs_and_breaks_ties_by_client(extract):
    audiences = {"D": "123", "A": "34", "B": "5", "C": "1"}
    history = extract(
        [
            make_exposure(client_id=client, bgid=bgid)
            for client, bgids in audiences.items()
            for bgid in bgids
        ]
    )
    assert rows(duplication.compute_audience_overlap(history, top=3)) == [
        ("A", "B", 2, 1, 0, 0.0),
        ("A", "D", 2, 3, 1, 0.25),
        ("B", "D", 1, 3, 0, 0.0),
    ]


def test_dayparts_use_local_time(extract):
    exposures = [
        seen(at()),
        seen(at(seconds=-1)),
        seen(at(hours=-7)),
        make_exposure(spot_local_utc_offset=None),
    ]
    assert rows(
        delivery.compute_daypart_delivery(extract(exposures)), "local_dt", "daypart"
    ) == [
        (None, "unknown"),
        (date(2024, 1, 9), "evening"),
        (date(2024, 1, 10), "morning"),
        (date(2024, 1, 10), "overnight"),
    ]


def test_exposure_path_collapses_consecutive_repeats_across_hours_without_truncation(
    extract,
):
    mostly_linear = [seen(at(hours=hour)) for hour in (0, 1, 5)] + [
        seen(at(hours=5), product=OTT),
        seen(at(days=9)),
    ]
    alternating = [
        seen(at(minutes=7 * n), bgid="H2", product=OTT if n % 2 else "LINEAR")
        for n in range(1000)
    ]
    assert rows(
        journeys.build_exposure_paths(extract(mostly_linear + alternating)),
        "bgid",
        "path",
        "exposures",
        "switches",
    ) == [
        ("H1", "LINEAR>STREAMING_TV>LINEAR", 5, 2),
        ("H2", ">".join(["LINEAR", OTT] * 500), 1000, 999),
    ]


def test_prior_linear_exposure_lookback_bounds_are_inclusive(extract):
    linear_exposures = [seen(at(), spot_id=spot) for spot in (None, 7, 3)]
    streaming_times = [
        at(microseconds=-1),
        at(),
        at(seconds=1.9),
        at(hours=168),
        at(hours=168, microseconds=1),
    ]
    matches = journeys.find_prior_linear_exposures(
        extract(linear_exposures + [seen(ts, product=OTT) for ts in streaming_times])
    )
    assert [row[-2:] for row in rows(matches)] == [
        (None, None),
        (7, 0),
        (7, 1),
        (7, 168 * 3600),
        (None, None),
    ]


def test_frequency_cap_window_excludes_lower_bound_and_includes_ties(extract):
    history = [seen(at(hours=hour), bgid="exactly a day") for hour in (0, 8, 16, 24)]
    history += [
        seen(at(hours=hour), bgid="just under") for hour in (0.001, 8, 16, 24, 31, 70)
    ]
    history += [seen(at(), bgid="at once", spot_id=spot) for spot in range(5)]
    assert rows(journeys.find_frequency_cap_breaches(extract(history))) == [
        ("A", "at once", 5, 5, at()),
        ("A", "just under", 4, 2, at(hours=24)),
    ]


def test_airing_audience_includes_unwatched_and_unlogged_airings(spark):
    airings = [
        make_airing(),
        make_airing(),
        make_airing(syscode=601),
        make_airing(ad_evnt_key=71, syscode=None),
        make_airing(ad_evnt_key=None),
    ]
    events = [
        stretch(0, 3),
        stretch(0, 15),
        stretch(0, 99, sbsc_guid_key=2),
        stretch(9, 0, sbsc_guid_key=3),
    ]
    events += [
        make_tuning_event(sbsc_guid_key=4, spot_lgth=0),
        make_tuning_event(ad_evnt_key=72, sbsc_guid_key=-1),
    ]
    audience = linear_viewing.compute_airing_audience(
        source(spark, "ad_airings", airings), source(spark, "tuning_events", events)
    )
    assert rows(audience) == [
        (70, "measured", 2, 4, Decimal("1.5")),
        (71, "unwatched", 0, 0, 0),
        (72, "unlogged", 0, 0, 0),
    ]


def test_watched_seconds_merges_overlapping_intervals(spark):
    intervals_by_subscriber = {
        1: [(0, 10), (10, 20), (5, 12)],
        2: [(0, 59), (60, 61)],
        3: [(30, 60), (60, 130.9)],
        4: [(-50, 5), (190, 500)],
        5: [(20, 10), (7, 7.9)],
    }
    events = [
        stretch(*interval, sbsc_guid_key=key, spot_lgth=200)
        for key, intervals in intervals_by_subscriber.items()
        for interval in intervals
    ]
    watch_time = linear_viewing.watched_seconds(source(spark, "tuning_events", events))
    assert [row[2:] for row in rows(watch_time)] == [
        (20, 1, 0.1),
        (60, 2, 0.3),
        (100, 1, 0.5),
        (15, 2, 0.075),
        (0, 0, 0),
    ]


def test_retention_covers_every_second_and_counts_each_view_once(spark):
    events = [
        stretch(0, 70, spot_lgth=300),
        stretch(50, 121, spot_lgth=300),
        make_tuning_event(spot_lgth=301),
    ]
    events += [
        stretch(120, 122, spot_lgth=300, sbsc_guid_key=2),
        stretch(299, 400, spot_lgth=300, sbsc_guid_key=2),
    ]
    retention = linear_viewing.compute_retention_by_second(
        source(spark, "tuning_events", events)
    )
    curve = rows(retention, "spot_second", "views", "tuned")
    assert curve == [
        (second, 2, tuned)
        for second, tuned in enumerate([1] * 120 + [2, 1] + [0] * 177 + [1])
    ]


def test_beacon_is_attributed_to_latest_play_within_five_minutes(spark):
    start_event = "defaultImpression"
    events_by_campaign = {
        1: [
            (start_event, -100),
            (start_event, -100),
            ("complete", 200),
            ("complete", 200),
        ],
        2: [(start_event, 0), ("complete", 300.001), ("click", -1), ("MIDPOINT", 5)],
        3: [
            (start_event, 0),
            ("midPoint", 7),
            (start_event, 10),
            ("click", 10),
            ("complete", 15),
            ("complete", 25),
        ],
        4: [("complete", 0)],
    }
    beacons = [
        make_beacon(cmpgn_key=key, evnt_nm=name, evnt_utc_ts=at(seconds=second))
        for key, events in events_by_campaign.items()
        for name, second in events
    ]
    funnel = streaming_viewing.compute_completion_funnel(
        source(spark, "ott_events", beacons)
    )
    assert rows(funnel) == [
        (1, 1, 0, 1, 0, 1.0),
        (2, 1, 0, 0, 0, 0.0),
        (3, 2, 1, 1, 1, 0.5),
    ]


def test_delivery_gaps_are_counted_only_between_active_flight_days(spark):
    flights = [
        campaign(),
        campaign(cmpgn_key=41),
        campaign(cmpgn_key=42, cmpgn_end_ts=at(days=-6)),
    ]
    beacons = [
        make_beacon(ad_evnt_key=day, evnt_utc_dt=date(2024, 1, day))
        for day in (1, 7, 10, 10, 12, 15, 30)
    ]
    report = streaming_viewing.build_flight_delivery_report(
        source(spark, "ott_campaigns", flights), source(spark, "ott_events", beacons)
    )
    assert rows(report) == [(40, 1, 4, 1, 4, 2), (41, 0, 0, 0, 0, 0)]


def test_market_rollup_sums_rows_and_counts_distinct_households_per_level(extract):
    history = [
        make_exposure(),
        make_exposure(geography="-1", client_id="B"),
        make_exposure(
            product=OTT, bgid="-1", client_id=None, impression_contribution=None
        ),
        make_exposure(ld_seq_nbr=None),
    ]
    assert rows(delivery.compute_market_rollup(extract(history))) == [
        (1, 0, None, None, None, 3, 2, 1, 2),
        (1, 1, "LINEAR", None, None, 2, 2, 1, 2),
        (1, 1, OTT, None, None, 1, 0, 0, 0),
        (1, 2, "LINEAR", "-1", None, 1, 1, 1, 1),
        (1, 2, "LINEAR", "501", None, 1, 1, 1, 1),
        (1, 2, OTT, "501", None, 1, 0, 0, 0),
        (1, 3, "LINEAR", "-1", "CLASSIC", 1, 1, 1, 1),
        (1, 3, "LINEAR", "501", "CLASSIC", 1, 1, 1, 1),
        (1, 3, OTT, "501", "CLASSIC", 1, 0, 0, 0),
    ]


def test_top_stations_break_ties_by_name_and_are_limited_to_five(extract):
    exposures = [
        make_exposure(station=name)
        for name in ("z", "z", "b", "B", "c", "d", "e", "-1", "-1", "-1")
    ]
    exposures += [
        make_exposure(station="z", bgid="-1", impression_contribution=None),
        make_exposure(client_id=None),
    ]
    assert rows(
        delivery.get_top_stations(extract(exposures)),
        "station_rank",
        "station",
        "impressions",
        "households",
    ) == [
        (1, "z", 2, 1),
        *((rank, name, 1, 1) for rank, name in enumerate("Bbcd", 2)),
    ]


def test_penetration_is_ratio_of_reached_to_total_market_households(spark, extract):
    exposures = [
        make_exposure(),
        make_exposure(product=OTT),
        make_exposure(bgid="H2"),
        make_exposure(bgid="-1"),
        make_exposure(geography="502"),
    ]
    subscriber_household_pairs = [
        (1, "H1"),
        (1, "H1"),
        (2, "H2"),
        (2, "H3"),
        (3, "H4"),
        (3, "-1"),
        (4, "H5"),
    ]
    households = make_df(
        spark, "sbsc_guid_key long, bgid string", subscriber_household_pairs
    )
    subscriber_markets = make_df(
        spark,
        "sbsc_guid_key long, geography string",
        [(key, "501") for key in (1, 1, 2, 3)],
    )
    assert rows(
        reach.compute_market_penetration(
            extract(exposures), households, subscriber_markets
        )
    ) == [
        ("A", "501", 2, 2, 1, 4, 0.5),
        ("A", "502", 1, 1, 0, 0, None),
    ]
