"""Streaming job tests covering late data, duplicates and recovery from mid-batch failures."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone

import pytest
from pyspark.errors import StreamingQueryException

from airtally.sources import merging
from airtally.sources.delivery_files import validate_header
from airtally.streaming import exposures
from airtally.streaming.airing_join import TuningAiringJoin
from airtally.streaming.delivery import ContinuousDelivery
from airtally.streaming.feeds import Feed
from airtally.streaming.frequency import HouseholdFrequency
from airtally.streaming.hourly import HourlyDelivery
from airtally.streaming.sessions import ViewingSessions
from tests import builders as make
from tests.builders import (
    make_airing,
    at,
    row_multiset,
    make_beacon,
    make_exposure,
    rows,
    source,
    stretch,
    make_tuning_event,
    values,
    warehouse,
)


class ScheduledJobRunner:
    """Simulates scheduled runs by creating a new job instance on the same folder for each run."""

    def __init__(self, folder, job_factory):
        self.new_job = lambda: job_factory(folder / "job")
        self.feeds = {
            table: Feed(folder / table, table) for table in self.new_job().feeds
        }

    def run(self, *feed_batches, job=None):
        for (table, feed), records in zip(self.feeds.items(), feed_batches):
            feed.send(source(feed.folder.spark, table, records))
        job = job or self.new_job()
        job.catch_up(*(feed.stream() for feed in self.feeds.values()))
        return job.read()

    @contextmanager
    def dying_job(self):
        with pytest.raises(StreamingQueryException, match="made-up power cut"):
            yield self.new_job()


def inject_failure_after(target, method_name):
    """Patch the method to raise after it completes, before Spark commits the batch to the checkpoint."""
    original = getattr(target, method_name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise OSError("made-up power cut")

    setattr(target, method_name, call_then_fail)


def test_impressions_are_deduplicated_regardless_of_lateness(folder):
    runner = ScheduledJobRunner(folder, exposures.ott_impressions_job)
    null_ts_beacon = make_beacon(ad_evnt_key=None, evnt_utc_ts=None)
    with runner.dying_job() as job:
        inject_failure_after(job, "apply")
        runner.run(
            [make_beacon(), null_ts_beacon, make_beacon(evnt_nm="click")], job=job
        )
    result_df = runner.run(
        [make_beacon(rcvd_ts=at(days=400)), null_ts_beacon, make_beacon(evnt_dur=30)]
    )
    assert rows(result_df, "ad_evnt_key", "evnt_dur") == [
        (None, 15),
        (80, 15),
        (80, 30),
    ]


def test_linear_exposures_are_deduplicated_across_batches(spark, folder):
    sources = warehouse(spark)
    runner = ScheduledJobRunner(
        folder, lambda job_folder: exposures.linear_exposures_job(job_folder, sources)
    )
    runner.run([stretch(0, 15), make_tuning_event(cust_key=404)])
    assert values(
        runner.run([stretch(15, 30), stretch(0, 30)]), "impression_contribution"
    ) == [0.5, 1]


def test_correction_does_not_retract_streaming_exposure(spark, folder):
    sources = warehouse(spark)
    runner = ScheduledJobRunner(
        folder, lambda job_folder: exposures.ott_exposures_job(job_folder, sources)
    )
    runner.run([make_beacon(evnt_utc_dt=None)])
    result_df = runner.run(
        [
            make_beacon(exclude_rec=1),
            make_beacon(ad_evnt_key=81),
            make_beacon(evnt_dur=30),
        ]
    )
    assert values(result_df, "spot_length") == [15, 30]


def test_hourly_counts_are_corrected_by_late_and_out_of_order_beacons(folder):
    runner = ScheduledJobRunner(folder, HourlyDelivery)
    late_beacons = [
        make_beacon(ad_evnt_key=key, rcvd_ts=at(hours=24, microseconds=1))
        for key in (1, 2)
    ]
    assert rows(runner.run([*late_beacons, make_beacon(evnt_utc_ts=at(hours=1))])) == [
        (50, at(), 2, 2),
        (50, at(hours=1), 1, 0),
    ]
    with runner.dying_job() as job:
        inject_failure_after(job.seen, "commit")
        runner.run(
            [
                make_beacon(ad_evnt_key=1, rcvd_ts=at(hours=24)),
                make_beacon(evnt_utc_ts=at(minutes=59)),
            ],
            job=job,
        )
    assert rows(runner.run()) == [(50, at(), 3, 1), (50, at(hours=1), 1, 0)]


@pytest.mark.parametrize("last_commit", ["seen", "totals"])
def test_household_frequency_recovers_from_failure_between_commits(
    spark, folder, last_commit
):
    sources = warehouse(
        spark, plus={"subscriber_records": [make.crosswalk(sbsc_guid_key=10)]}
    )
    runner = ScheduledJobRunner(
        folder, lambda job_folder: HouseholdFrequency(job_folder, sources)
    )
    runner.run(
        [
            make_tuning_event(),
            make_tuning_event(cust_key=2),
            make_tuning_event(sbsc_guid_key=404),
        ]
    )
    with runner.dying_job() as job:
        inject_failure_after(
            job.seen if last_commit == "seen" else job.totals.storage, "commit"
        )
        runner.run(
            [
                make_tuning_event(sbsc_guid_key=10, ad_evnt_start_ts=at(days=-90)),
                make_tuning_event(ad_evnt_key=71),
            ],
            job=job,
        )
    assert rows(runner.run()) == [
        (1, "H9", 2, at(days=-90), at()),
        (2, "H9", 1, at(), at()),
    ]


def test_small_batch_writes_only_changed_totals_and_seen_views_are_compacted(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(merging, "COMPACT_AT", 3)
    job = HouseholdFrequency(folder, warehouse(spark))
    job.apply(
        source(
            spark,
            "tuning_events",
            [make_tuning_event(cust_key=key) for key in range(100)],
        ),
        0,
    )
    totals = job.totals.storage
    initial_parts = set(totals.snapshot().parts)
    job.apply(source(spark, "tuning_events", [make_tuning_event(ad_evnt_key=71)]), 1)
    assert initial_parts < set(totals.snapshot().parts)
    assert rows(
        totals.read(set(totals.snapshot().parts) - initial_parts), "cust_key", "airings"
    ) == [(1, 2)]

    job.apply(
        source(
            spark,
            "tuning_events",
            [make_tuning_event(ad_evnt_key=key) for key in (70, 72)],
        ),
        2,
    )
    assert len(job.seen.snapshot().parts) == 1
    assert row_multiset(job.read(), "airings") == {(1,): 99, (3,): 1}


def test_late_ad_merges_two_sessions_across_week_boundary(folder):
    def offset_from_monday(minutes):
        return at(days=4.5, minutes=minutes)

    def make_ad(minutes, **overrides):
        return make_beacon(evnt_utc_ts=offset_from_monday(minutes), **overrides)

    runner = ScheduledJobRunner(folder, ViewingSessions)
    first_batch = [
        make_ad(-50),
        make_ad(-25, crtv_key=None),
        make_ad(35, crtv_key=61),
        make_ad(65.001),
        make_ad(5, sbsc_guid_key=2),
    ]
    assert values(runner.run(first_batch), "ads") == [1, 1, 1, 2]
    with runner.dying_job() as job:
        inject_failure_after(job.ads, "commit")
        runner.run([make_ad(5), make_ad(5, ad_evnt_key=81)], job=job)
    assert rows(runner.run([make_beacon(evnt_nm="error")])) == [
        (2, offset_from_monday(5), offset_from_monday(5), 1, 1),
        (9, offset_from_monday(-50), offset_from_monday(35), 4, 2),
        (9, offset_from_monday(65.001), offset_from_monday(65.001), 1, 1),
    ]


def test_feeds_join_within_three_days_and_output_includes_unmatched_events(folder):
    # Daylight saving time starts in the session time zone during this period and must not extend the join window.
    march_offset = datetime(2024, 3, 9, tzinfo=timezone.utc) - at()

    def make_tuning_at(key, hours):
        return make_tuning_event(
            ad_evnt_key=key, rcvd_ts=at(hours=hours) + march_offset
        )

    def make_airing_at(key, hours):
        return make_airing(ad_evnt_key=key, rcvd_ts=at(hours=hours) + march_offset)

    runner = ScheduledJobRunner(folder, TuningAiringJoin)
    runner.run(
        [make_tuning_at(1, 0), make_tuning_at(2, 0), make_tuning_at(None, 0)],
        [make_airing_at(3, 0), make_airing_at(None, 0), make_airing_at(5, 0)],
    )
    runner.run(
        [make_tuning_at(3, 72), make_tuning_at(3, 72), make_tuning_at(4, 99)],
        [make_airing_at(1, 72), make_airing_at(1, 72), make_airing_at(2, 72.001)],
    )
    matched = [(1, 600), (3, 600)] * 2
    unmatched = [(None, None), (2, None), (4, None)]
    assert row_multiset(runner.run(), "ad_evnt_key", "syscode") == Counter(
        matched + unmatched
    )


def test_out_of_order_rows_are_joined_and_late_match_retracts_unmatched_event(folder):
    def make_tuning_at(key, hours):
        return make_tuning_event(ad_evnt_key=key, rcvd_ts=at(hours=hours))

    def make_airing_at(key, hours):
        return make_airing(ad_evnt_key=key, rcvd_ts=at(hours=hours))

    runner = ScheduledJobRunner(folder, TuningAiringJoin)
    runner.run(
        [make_tuning_at(1, 0), make_tuning_at(2, 0), make_tuning_at(3, 900)],
        [make_airing_at(9, 900)],
    )
    assert values(runner.new_job().read_settled(), "ad_evnt_key") == [1, 2]
    with runner.dying_job() as job:
        inject_failure_after(job.table, "commit")
        runner.run(
            [make_tuning_at(4, 898), make_tuning_at(5, 898)],
            [make_airing_at(4, 898), make_airing_at(1, 5)],
            job=job,
        )
    result_df = runner.run([make_tuning_at(9, 901)])
    assert rows(result_df, "ad_evnt_key", "syscode") == [
        (1, 600),
        (2, None),
        (3, None),
        (4, 600),
        (5, None),
        (9, 600),
    ]


def test_continuous_delivery_preserves_input_duplicates_and_is_idempotent_on_retry(
    folder,
):
    runner = ScheduledJobRunner(folder, ContinuousDelivery)
    with runner.dying_job() as job:
        inject_failure_after(job, "apply")
        runner.run(
            [make_exposure(), make_exposure(), make_exposure(ld_seq_nbr=None)], job=job
        )
    assert values(
        runner.run([make_exposure(), make_exposure(ld_seq_nbr=-2)]), "ld_seq_nbr"
    ) == [-2, 1, 1, 1]
    for delivery in runner.new_job().deliveries().values():
        validate_header(delivery)
