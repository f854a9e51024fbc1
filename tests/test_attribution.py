"""Test attribution on small datasets against hand-computed values or a reference Markov chain."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from airtally.attribution import channels, credits, lift, response
from airtally.config import DateRange
from tests.builders import (
    EVENT_DAY,
    at,
    make_conversion,
    make_exposure,
    make_df,
    rows,
    seen,
    source,
)


@pytest.fixture
def tables(spark):
    return lambda conversions, history: (
        source(spark, "conversions", conversions),
        source(spark, "exposure_history", history),
    )


def test_first_touch_last_touch_linear_and_time_decay_credits(tables, folder):
    history = [
        seen(at(hours=-168, microseconds=-1), campaign="too old"),
        seen(at(hours=-168), campaign="C1"),
        seen(at(hours=-168), campaign=None),
        *[seen(at(hours=-24), campaign="C1")] * 2,
        seen(at(), campaign="C0"),
        seen(at(microseconds=1), campaign="too late"),
        seen(at(), bgid="-1"),
    ]
    conversions = [
        make_conversion(value_cents=70),
        make_conversion(value_cents=100),
        make_conversion(None),
    ]
    conversions += [
        make_conversion(bgid=None, value_cents=5),
        make_conversion(bgid="-1"),
    ]
    table = credits.CreditTable(folder)
    for _ in range(2):
        table.replace_weeks(
            credits.compute_conversion_credits(*tables(conversions, history))
        )

    def compute_time_decay_credit(*ages_hours):
        share = sum(0.5 ** (age / 48) for age in ages_hours) / sum(
            0.5 ** (age / 48) for age in (168, 168, 24, 0)
        )
        return pytest.approx(share), pytest.approx(100 * share)

    assert rows(table.campaign_totals()) == [
        ("A", None, None, 2, 2, 2, 2, 5),
        ("A", "LINEAR", None, 1, 0, 0.25, *compute_time_decay_credit(168)),
        ("A", "LINEAR", "C0", 0, 1, 0.25, *compute_time_decay_credit(0)),
        ("A", "LINEAR", "C1", 0, 0, 0.5, *compute_time_decay_credit(168, 24)),
    ]


def test_credits_scale_to_household_with_billions_of_exposure_conversion_pairs(
    spark, tables
):
    def repeat_every_ten_seconds(df, time_col):
        return df.selectExpr(
            f"* EXCEPT ({time_col})", "explode(sequence(1, 60000)) AS step"
        ).selectExpr("*", f"timestamp_seconds(10 * step) AS {time_col}")

    conversion_df, exposure_df = tables([make_conversion()], [make_exposure()])
    credits_df = credits.compute_conversion_credits(
        repeat_every_ten_seconds(conversion_df, "conv_ts"),
        repeat_every_ten_seconds(exposure_df, "viewership_start_ts_utc"),
    )
    assert rows(credits_df.groupBy("campaign").sum("last_touch")) == [("C1", 60_000)]


def test_lift_only_includes_markets_with_control_group(spark, tables):
    markets = {
        "H1": "a",
        "H2": "a",
        "H3": "a",
        "H4": "a",
        "H5": "a",
        "H6": "b",
        "H7": "c",
    }
    history = [
        make_exposure(),
        make_exposure(),
        make_exposure(bgid="H6"),
        seen(at(hours=12), bgid="H2"),
        make_exposure(client_id="B"),
    ]
    conversions = [
        make_conversion(at(days=1), bgid=bgid)
        for bgid in ("H1", "H1", "H2", "H6", "H7", "stranger")
    ]
    households = make_df(spark, "bgid string, geography string", markets.items())
    date_ranges = DateRange(EVENT_DAY, EVENT_DAY), DateRange(
        date(2024, 1, 11), date(2024, 1, 12)
    )
    assert rows(
        lift.compute_conversion_lift(
            *tables([*conversions, make_conversion(bgid="H3")], history),
            households,
            *date_ranges,
        )
    ) == [
        ("A", 1, 1, 4, 1, 0.25, 4),
        ("B", 1, 0, 4, 0, 0, None),
    ]


def test_overlapping_airings_split_response_and_windows_are_end_exclusive(tables):
    starts = {1: at(), 2: at(minutes=10), 3: at(hours=5)}
    history = [
        make_exposure(spot_id=spot, spot_start_ts_utc=start)
        for spot, start in starts.items()
    ] * 2
    times = [
        at(minutes=-60, microseconds=-1),
        at(minutes=-60),
        at(),
        at(minutes=12),
        at(minutes=12),
        at(minutes=15),
    ]
    assert rows(
        response.compute_response_spikes(
            *tables([make_conversion(time, bgid=None) for time in times], history)
        )
    ) == [
        ("A", 1, starts[1], 2, 0.25, 1.75, 1.5),
        ("A", 2, starts[2], 2, 0.25, 1.75, 1.5),
        ("A", 3, starts[3], 0, 0, 0, 0),
    ]


def compute_conversion_probability(transitions, removed_channel=None):
    """Return the conversion probability by iterating the Markov chain until the unabsorbed mass is negligible."""
    state_probs, conversion_prob = {"start": 1.0}, 0.0
    while sum(state_probs.values()) > 1e-13:
        next_probs = defaultdict(float)
        for from_state, prob in state_probs.items():
            for to_state, count in transitions[from_state].items():
                next_probs[to_state] += prob * count / transitions[from_state].total()
        conversion_prob += next_probs["won"]
        state_probs = {
            state: prob
            for state, prob in next_probs.items()
            if state not in ("won", "lost", removed_channel)
        }
    return conversion_prob


def test_removal_effects_match_reference_markov_chain(tables):
    rng = random.Random(4)

    def make_random_event(clients):
        return (
            rng.choice(clients),
            f"H{rng.randrange(25)}",
            at(minutes=20 * rng.randrange(12)),
        )

    touches = {
        (*make_random_event("ABC"), rng.choice(["x", "y", "z", "-1"]))
        for _ in range(250)
    } | {("A", "H99", at(), "dud")}
    conversions = [make_random_event("AB") for _ in range(30)]
    transitions = defaultdict(lambda: defaultdict(Counter))
    channel_outcomes = defaultdict(list)
    for journey in {touch[:2] for touch in touches}:
        journey_touches = sorted(touch[2:] for touch in touches if touch[:2] == journey)
        conversion_ts = min(
            (
                conv[2]
                for conv in conversions
                if conv[:2] == journey and conv[2] >= journey_touches[0][0]
            ),
            default=None,
        )
        path = [
            channel
            for time, channel in journey_touches
            if conversion_ts is None or time <= conversion_ts
        ]
        for from_state, to_state in zip(
            ["start", *path], [*path, "won" if conversion_ts else "lost"]
        ):
            transitions[journey[0]][from_state][to_state] += 1
        for channel in set(path):
            channel_outcomes[journey[0], channel].append(conversion_ts is not None)

    def compute_expected_effect(client, channel):
        baseline = compute_conversion_probability(transitions[client])
        return (
            pytest.approx(
                1
                - compute_conversion_probability(transitions[client], channel)
                / baseline,
                abs=1e-9,
            )
            if baseline
            else None
        )

    actual = rows(
        channels.compute_removal_effects(
            *tables(
                [
                    make_conversion(time, client_id=client, bgid=bgid)
                    for client, bgid, time in conversions
                ],
                [
                    seen(time, client_id=client, bgid=bgid, channel=name)
                    for client, bgid, time, name in touches
                ]
                * 2,
            )
        )
    )
    assert actual == [
        (*key, len(outcomes), sum(outcomes), compute_expected_effect(*key))
        for key, outcomes in sorted(channel_outcomes.items())
    ]
    assert ("A", "dud", 1, 0, 0.0) in actual
