"""Tests that incremental merge jobs are idempotent and independent of batch order."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airtally.plans.address_history import AddressHistory
from airtally.plans.beacon_store import BeaconStore
from airtally.plans.landing import TuningLanding
from airtally.plans.ledger import ExposureLedger
from airtally.sources import merging
from airtally.sources.warehouse import Warehouse
from tests.builders import (
    EVENT_DAY,
    OPEN_END_DATE,
    address,
    at,
    row_multiset,
    make_beacon,
    rows,
    seen,
    source,
    stretch,
    make_tuning_event,
    values,
)


def test_landing_classifies_events_by_first_failed_check_and_is_idempotent(
    spark, folder
):
    events = [
        *(make_tuning_event(rcvd_ts=at(hours=hours)) for hours in (2, 1, 1)),
        make_tuning_event(regn_nm=None, sbsc_guid_key=-1),
        make_tuning_event(sbsc_guid_key=-1, spot_lgth=0),
        make_tuning_event(ad_evnt_start_dt=None),
        stretch(5, 1, spot_lgth=0),
        stretch(1.000002, 1.000001),
    ]
    for _ in range(2):
        landing = TuningLanding(folder)
        landing.land(source(spark, "tuning_events", events))
    single_row_statuses = [
        "accepted",
        "bad_length",
        "no_key",
        "reversed",
        "unknown_subscriber",
    ]
    assert set(rows(landing.summary())) == {
        (None, "no_time", 1, at(hours=1)),
        (EVENT_DAY, "repeat", 2, at(hours=2)),
        *((EVENT_DAY, status, 1, at(hours=1)) for status in single_row_statuses),
    }


def test_incremental_landing_with_replayed_batch_matches_full_load(
    spark, folder, small_dir
):
    events_df = Warehouse.from_folder(spark, small_dir).tuning_events
    full_landing = TuningLanding(folder / "once")
    incremental_landing = TuningLanding(folder / "slices")
    full_landing.land(events_df)
    is_early = F.col("rcvd_ts") < F.lit(at(days=11))
    for batch_filter in (~is_early, is_early, ~is_early):
        incremental_landing.land(events_df.where(batch_filter))
    assert row_multiset(incremental_landing.accepted()) == row_multiset(
        full_landing.accepted()
    )
    assert row_multiset(incremental_landing.quarantine()) == row_multiset(
        full_landing.quarantine()
    )


def test_landing_rewrites_only_date_partitions_in_its_input(spark, folder):
    landing = TuningLanding(folder)
    landing.land(
        source(
            spark,
            "tuning_events",
            [
                make_tuning_event(spot_lgth=0),
                make_tuning_event(ad_evnt_start_dt=date(2024, 1, 11)),
            ],
        )
    )
    unaffected_parts = landing.table.snapshot().where(
        lambda part: part["ad_evnt_start_dt"] != EVENT_DAY
    )
    landing.land(source(spark, "tuning_events", [make_tuning_event()]))
    assert values(landing.summary(), "status") == ["accepted", "accepted", "bad_length"]
    assert set(unaffected_parts) < set(landing.table.snapshot().parts)


def test_address_merge_writes_only_changed_subscriber_and_compacts_buckets(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(merging, "COMPACT_AT", 3)
    history = AddressHistory(folder)
    history.merge(
        source(
            spark,
            "subscriber_records",
            [address(sbsc_guid_key=key) for key in range(200)],
        )
    )
    storage = history.table.storage
    initial_parts = set(storage.snapshot().parts)

    history.merge(
        source(
            spark, "subscriber_records", [address(eff_start_dt=EVENT_DAY, zip_key=4)]
        )
    )
    assert initial_parts < set(storage.snapshot().parts)
    assert values(
        storage.read(set(storage.snapshot().parts) - initial_parts), "sbsc_guid_key"
    ) == [9, 9]

    history.merge(
        source(
            spark, "subscriber_records", [address(eff_start_dt=EVENT_DAY, zip_key=5)]
        )
    )
    assert len(initial_parts ^ set(storage.snapshot().parts)) == 2
    assert (
        row_multiset(history.read(), "zip_key")
        == row_multiset(storage.read(), "zip_key")
        == {(3,): 200, (5,): 1}
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_beacon_upsert_keeps_latest_record_regardless_of_batch_order(
    spark, folder, order
):
    later_ts = at(days=20)
    batches = [
        [
            make_beacon(ad_evnt_key=1),
            make_beacon(ad_evnt_key=2),
            make_beacon(ad_evnt_key=3),
        ],
        [
            make_beacon(ad_evnt_key=1, evnt_dur=None, rcvd_ts=later_ts),
            make_beacon(
                ad_evnt_key=2, sbsc_guid_key=None, evnt_dur=99, rcvd_ts=later_ts
            ),
            make_beacon(ad_evnt_key=2, evnt_dur=5, rcvd_ts=later_ts),
            *[make_beacon(ad_evnt_key=None, rcvd_ts=later_ts)] * 2,
        ],
    ]
    store = BeaconStore(folder)
    for batch_index in order:
        store.merge(source(spark, "ott_events", batches[batch_index]))
    first_ts = at(hours=1)
    assert rows(
        store.read(), "ad_evnt_key", "evnt_dur", "rcvd_ts", "first_rcvd_ts"
    ) == [
        (1, None, later_ts, first_ts),
        (2, 5, later_ts, first_ts),
        (3, 15, first_ts, first_ts),
    ]
    assert store.quarantine.read().count() == 2


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_address_versions_are_independent_of_batch_order(spark, folder, order):
    def january(day):
        return date(2024, 1, day)

    def make_change(day, zip_key, **overrides):
        return address(eff_start_dt=day and january(day), zip_key=zip_key, **overrides)

    batches = [
        [
            make_change(1, 7),
            make_change(20, 7),
            make_change(25, 7),
            make_change(1, 3, sbsc_guid_key=2),
        ],
        [
            make_change(10, 5),
            make_change(10, 8),
            make_change(None, 1),
            make_change(12, None),
            make_change(1, 1, sbsc_guid_key=-1),
        ],
    ]
    history = AddressHistory(folder)
    for batch_index in order:
        history.merge(source(spark, "subscriber_records", batches[batch_index]))
    assert rows(history.read()) == [
        (2, january(1), OPEN_END_DATE, 3),
        (9, january(1), january(9), 7),
        (9, january(10), january(19), 8),
        (9, january(20), OPEN_END_DATE, 7),
    ]


def test_ledger_resumes_after_last_merged_load(spark, folder):
    def make_row(sequence, spot_id, share, timestamp=at()):
        return seen(
            timestamp,
            ld_seq_nbr=sequence,
            spot_id=spot_id,
            impression_contribution=share and Decimal(share),
        )

    initial_rows = [
        make_row(1, 1, "0.9"),
        make_row(1, 2, "0.3", at(days=-30)),
        make_row(1, None, "1", None),
        make_row(None, 3, "1"),
    ]
    new_rows = [
        make_row(2, 1, "0.2"),
        make_row(2, 1, "0.4"),
        make_row(5, None, None, None),
    ]
    assert ExposureLedger(folder).merge_loads(
        source(spark, "exposure_history", initial_rows)
    ) == [1]
    ledger = ExposureLedger(folder)
    full_history_df = source(spark, "exposure_history", initial_rows + new_rows)
    assert ledger.merge_loads(full_history_df) == [2, 5]
    assert ledger.merge_loads(full_history_df) == []
    assert rows(
        ledger.read(),
        "spot_id",
        "first_seq",
        "last_seq",
        "load_cnt",
        "impression_contribution",
    ) == [
        (None, 1, 5, 2, None),
        (1, 1, 2, 2, Decimal("0.4")),
        (2, 1, 1, 1, Decimal("0.3")),
    ]
