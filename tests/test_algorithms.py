"""Test each algorithm against a brute-force or sequential reference implementation."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from airtally.algorithms.as_of import with_latest_as_of
from airtally.algorithms.components import with_linked_group_id
from airtally.algorithms.containment import join_on_substring
from airtally.algorithms.near_text import join_on_edit_distance
from airtally.algorithms.numbering import with_group_row_number
from airtally.algorithms.running_totals import with_running_totals
from airtally.algorithms.sessions import with_session_start
from tests.builders import at, row_multiset, make_df, rows


def random_text(rng, alphabet, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


@pytest.mark.parametrize("wildcards", [True, False])
def test_substring_join_matches_brute_force(spark, wildcards):
    rng = random.Random(3)

    def make_nullable_text(max_length):
        return (
            None
            if rng.random() < 0.1
            else random_text(rng, "aaAb1%_\\.\né😀", max_length)
        )

    def contains(text, pattern):
        wildcard_to_regex = {"%": ".*", "_": "."} if wildcards else {}
        regex = "".join(
            wildcard_to_regex.get(character, re.escape(character))
            for character in pattern
        )
        return text is not None and re.search(regex, text, re.DOTALL)

    texts = [
        (
            rng.choice([1, 1, 2, 3, None]),
            key,
            make_nullable_text(9),
            make_nullable_text(14),
        )
        for key in range(300)
    ]
    patterns = [
        (rng.choice([1, 1, 2, 4, None]), key, make_nullable_text(5))
        for key in range(400)
    ]
    expected = Counter(
        (text_key, pattern_key)
        for group, text_key, *text_values in texts
        for pattern_group, pattern_key, pattern in patterns
        if group is not None and group == pattern_group and pattern is not None
        if any(contains(text, pattern) for text in text_values)
    )
    joined_df = join_on_substring(
        make_df(spark, "g int, text_key int, a string, b string", texts),
        make_df(spark, "g int, pattern_key int, pattern string", patterns),
        "g",
        ["a", "b"],
        "pattern",
        wildcards,
    )
    assert row_multiset(joined_df, "text_key", "pattern_key") == expected


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(4)

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", "a", "z"])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    vocabulary = {
        random_text(rng, "abcd", max_length) for max_length in [2, 5, 9, 24] * 20
    }
    query_words = {add_typos(word) for word in sorted(vocabulary) for _ in range(12)}
    pairs = (
        (a, b, edit_distance(a, b))
        for a in query_words
        for b in vocabulary
        if abs(len(a) - len(b)) <= limit
    )
    join_inputs = make_df(spark, "a string", zip(query_words)), make_df(
        spark, "b string", zip(vocabulary)
    )
    joined_df = join_on_edit_distance(*join_inputs, "a", "b", limit)
    assert rows(joined_df) == sorted(pair for pair in pairs if pair[2] <= limit)


@pytest.mark.parametrize(
    "tolerance", [timedelta(minutes=10), timedelta(hours=1), timedelta(hours=5)]
)
def test_as_of_lookup_matches_brute_force(spark, tolerance):
    rng = random.Random(5)
    events = [
        (
            event_id,
            rng.choice("aaab"),
            at(minutes=10 * rng.randint(0, 300)),
            rng.random() < 0.15,
        )
        for event_id in range(600)
    ]
    markers = [
        (time, event_id, key) for event_id, key, time, is_marker in events if is_marker
    ]

    def get_latest_marker_id(key, time):
        return max(
            (m for m in markers if m[2] == key and time - tolerance <= m[0] <= time),
            default=[None] * 2,
        )[1]

    events_df = make_df(
        spark, "number int, key string, time timestamp, is_mark boolean", events
    ).withColumn("mark", F.when(F.col("is_mark"), F.struct("time", "number")))
    result_df = with_latest_as_of(events_df, ["key"], "time", "mark", tolerance)
    assert rows(result_df, "number", "latest.number") == [
        (event_id, get_latest_marker_id(key, time)) for event_id, key, time, _ in events
    ]


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(6)
    chain = [(1000 + step // 2, f"c{(step + 1) // 2}") for step in range(300)]
    star = [(2000 + leaf, "hub") for leaf in range(200)]
    random_edges = [(rng.randint(0, 150), str(rng.randint(0, 150))) for _ in range(150)]
    records = (
        chain
        + star
        + random_edges
        + [(None, None), (None, None), (5000, None), (None, "5000")]
    )
    rng.shuffle(records)

    expected, unvisited = set(), set(range(len(records)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                i
                for i in unvisited
                if any(x == y is not None for x, y in zip(records[node], records[i]))
            }
            unvisited -= neighbors
            component.extend(neighbors)
        expected.add(frozenset(component))

    records_df = make_df(
        spark,
        "number int, x long, y string",
        [(n, *record) for n, record in enumerate(records)],
    )
    actual = defaultdict(set)
    for group_id, record_id in rows(
        with_linked_group_id(records_df, ["x", "y"]), "group_id", "number"
    ):
        actual[group_id].add(record_id)
    assert set(map(frozenset, actual.values())) == expected


@pytest.mark.parametrize("records", [[], [(1,), (2,)]])
def test_unlinked_records_form_singleton_components(spark, records):
    grouped_df = with_linked_group_id(make_df(spark, "x long", records), ["x"])
    assert len(row_multiset(grouped_df, "group_id")) == len(records)


def test_sessionization_matches_sequential_scan(spark):
    rng, gap = random.Random(7), timedelta(minutes=30)
    events = sorted(
        (
            rng.choice("ab"),
            at(minutes=15 * rng.randint(0, 400), microseconds=rng.randint(0, 1)),
        )
        for _ in range(400)
    )
    expected = []
    for key, time in events:
        same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= gap
        )
        expected.append((key, time, expected[-1][2] if same_session else time))
    assert (
        rows(
            with_session_start(
                make_df(spark, "key string, time timestamp", events), "key", "time", gap
            )
        )
        == expected
    )


def test_group_row_numbers_are_consecutive_and_follow_sort_order(spark):
    records = [(number % 2, number % 3, f"id{number}") for number in range(3000)]
    numbered_df = with_group_row_number(
        make_df(spark, "g int, tier int, id string", records),
        ["g"],
        F.col("tier"),
        "id",
    )
    for group in (0, 1):
        row_numbers, tiers = zip(
            *rows(numbered_df.where(F.col("g") == group), "place", "tier")
        )
        assert list(row_numbers) == list(range(1500))
        assert list(tiers) == sorted(tiers)


def test_running_totals_match_brute_force(spark):
    rng = random.Random(21)
    times = [at(minutes=20 * rng.randrange(40)) for _ in range(90)]
    records = [
        (rng.choice([1, None]), time, rng.choice([None, -2, 5])) for time in times
    ]
    expected = Counter(
        (
            key,
            time,
            amount,
            sum(
                other[2] or 0
                for other in records
                if other[0] == key and other[1] <= time
            ),
        )
        for key, time, amount in records
    )
    df = make_df(spark, "key int, time timestamp, amount int", records)
    assert (
        row_multiset(with_running_totals(df, ["key"], "time", ["amount"])) == expected
    )
