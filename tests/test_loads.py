"""Tests for the extract table lifecycle: loads, reloads, failures, concurrency, retention and purging."""

import logging
import shutil
from collections import Counter
from datetime import date, time
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airtally.config import DateRange, LoadOptions, RunStamp
from airtally.defaults import (
    MISSED_WEEKLY_RUNS,
    ON_DEMAND_DATES,
    WEEKLY_RERUN,
    WEEKLY_RUN,
)
from airtally.operators.calendar import AmbiguousCalendarError
from airtally.operators.extract import Load
from airtally.operators.history import get_expiring_dates, history_cutoff
from airtally.plans import extract_table, load, unload
from airtally.plans.extract_table import ExtractTable
from airtally.sources.delivery_files import get_latest_delivery, read_delivery
from airtally.sources.workspace import get_shared_folder
from tests import builders as make
from tests.builders import (
    row_multiset,
    make_exposure,
    make_df,
    rows,
    settings,
    source,
    values,
    warehouse,
)
from tests.shuffles import track_write_shuffles

TODAY = WEEKLY_RUN.run_date
KEEP_THREE_LOADS = LoadOptions(history_limit=3)


def december(day):
    return date(2023, 12, day)


def make_history_table(folder, history):
    table = ExtractTable(folder / "extract")
    extract_table.import_history(
        table, source(folder.spark, "exposure_history", history)
    )
    return table


def count_rows_by_load(table):
    return row_multiset(table.read(), "ld_seq_nbr", "process_dt")


def read_stored_households(table):
    files = Path(table.folder.path).rglob("*.parquet")
    return {
        bgid
        for file in files
        for bgid in pq.ParquetFile(file).read()["bgid"].to_pylist()
    }


@pytest.fixture(scope="module")
def sources(spark):
    return warehouse(spark)


@pytest.fixture
def table(folder):
    """Return an extract table with single-row loads 1 to 4, processed on December 1 to 4."""
    return make_history_table(
        folder,
        [
            make_exposure(ld_seq_nbr=day, process_dt=december(day))
            for day in (1, 2, 3, 4)
        ],
    )


@pytest.mark.parametrize("days", [[], [1, 2, 2, 3, 4], [None, 1, 2, 3], [None]])
@pytest.mark.parametrize("limit", [1, 3])
def test_partition_based_cutoff_matches_row_based_cutoff(spark, days, limit):
    dates = [day and december(day) for day in days]
    cutoff_dates = values(
        history_cutoff(make_df(spark, "process_dt date", zip(dates)), limit),
        "process_dt",
    )
    assert sorted(get_expiring_dates(dates, limit)) == list(filter(None, cutoff_dates))


def test_weekly_load_appends_rows_expires_old_dates_and_returns_report(sources, table):
    report = load.run_weekly_load(sources, table, WEEKLY_RUN, KEEP_THREE_LOADS)
    assert count_rows_by_load(table) == {
        (3, december(3)): 1,
        (4, december(4)): 1,
        (100, TODAY): 2,
    }
    assert report == load.LoadReport(
        WEEKLY_RUN,
        DateRange(date(2024, 1, 8), date(2024, 1, 21)),
        1,
        1,
        1,
        (december(2), december(1)),
    )


def test_reload_overwrites_its_rows_but_restart_is_noop(sources, table):
    load.run_weekly_load(sources, table, WEEKLY_RUN, KEEP_THREE_LOADS)
    published_snapshot = table.snapshot()
    assert (
        load.run_weekly_load(
            sources, ExtractTable(table.folder), WEEKLY_RUN, KEEP_THREE_LOADS
        )
        is None
    )
    assert table.snapshot() == published_snapshot

    load.run_weekly_load(sources, table, WEEKLY_RERUN, KEEP_THREE_LOADS)
    assert count_rows_by_load(table) == {(4, december(4)): 1, (100, TODAY): 2}
    assert values(table.read_load(), "load_ts") == [WEEKLY_RERUN.load_time] * 2


def test_same_run_stamp_reloads_when_client_list_or_options_change(
    sources, table, tmp_path
):
    def run_load(client_numbers, options=LoadOptions()):
        (tmp_path / "clients.txt").write_text("\n".join(client_numbers))
        path = str(tmp_path / "clients.txt")
        return load.run_on_demand_load(
            sources, table, path, ON_DEMAND_DATES, WEEKLY_RUN, options
        )

    assert run_load(["1010"]).linear_rows == 0
    assert run_load(["1001", "7"]).linear_rows == 1
    assert run_load(["7", "1001", "7"]) is None
    assert (
        run_load(["7", "1001"], LoadOptions(null_streaming_spot_start=True)).linear_rows
        == 1
    )
    assert values(table.read_load(100), "spot_start_ts_utc") == [None, make.NOON]


def test_load_logs_its_scope_before_reading_events(sources, table, caplog, monkeypatch):
    for method_name in ("linear_rows", "streaming_rows"):
        monkeypatch.setattr(Load, method_name, lambda _: 1 / 0)
    with caplog.at_level(logging.INFO, "airtally"), pytest.raises(ZeroDivisionError):
        load.run_weekly_load(sources, table, WEEKLY_RUN, KEEP_THREE_LOADS)
    assert all(
        expected in caplog.text
        for expected in ("1 client rows", "2024-01-08", "2024-01-21", "2023-12-02")
    )


def test_completed_load_cleans_up_lookups_and_preserves_spark_conf(spark, table):
    state_before = get_shared_folder(spark).glob("*"), spark.conf.getAll
    load.run_weekly_load(warehouse(spark), table, WEEKLY_RUN)
    assert (get_shared_folder(spark).glob("*"), spark.conf.getAll) == state_before

    other_session = spark.newSession()
    conf_before = other_session.conf.getAll
    warehouse(other_session)
    assert other_session.conf.getAll == conf_before


def test_load_failing_midway_commits_and_delivers_nothing(
    sources, table, folder, monkeypatch
):
    def raise_connection_error(_):
        raise ConnectionError("made up for the test")

    counts_before = count_rows_by_load(table)
    weekly_load = Load.weekly(sources, WEEKLY_RUN, KEEP_THREE_LOADS)
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(Load, "streaming_rows", raise_connection_error)
        unload.load_and_deliver(weekly_load, table, folder / "outbox")
    assert table.read(table.uncommitted_parts()).count() == 1
    assert count_rows_by_load(table) == counts_before
    assert get_latest_delivery(folder / "outbox") is None

    delivery = unload.load_and_deliver(
        weekly_load, ExtractTable(table.folder), folder / "outbox"
    )
    assert count_rows_by_load(table) == {
        (3, december(3)): 1,
        (4, december(4)): 1,
        (100, TODAY): 2,
    }
    assert values(read_delivery(delivery), "product") == ["LINEAR", "STREAMING_TV"]


def test_concurrent_loads_match_sequential_loads(sources, table):
    stamp = RunStamp.at(101, TODAY, time(15))
    first = load.stage_load(Load.weekly(sources, WEEKLY_RUN, KEEP_THREE_LOADS), table)
    on_demand_load = Load.on_demand(
        sources, sources.requests, ON_DEMAND_DATES, stamp, KEEP_THREE_LOADS
    )
    second = load.stage_load(on_demand_load, ExtractTable(table.folder))
    assert first.base == second.base

    load.publish_load(first)
    assert load.publish_load(second).expired_dates == (december(3),)
    assert count_rows_by_load(table) == {
        (4, december(4)): 1,
        (100, TODAY): 2,
        (101, TODAY): 2,
    }


def test_only_first_attempt_of_same_run_is_published(sources, table):
    attempts = [
        load.stage_load(Load.weekly(sources, WEEKLY_RUN, KEEP_THREE_LOADS), table)
        for _ in range(2)
    ]
    assert [load.publish_load(attempt) is None for attempt in attempts] == [False, True]
    assert count_rows_by_load(table) == {
        (3, december(3)): 1,
        (4, december(4)): 1,
        (100, TODAY): 2,
    }
    assert table.uncommitted_parts() == []


def test_empty_client_list_inserts_no_rows_but_still_applies_deletes(
    sources, folder, tmp_path
):
    history = [
        (3, december(3)),
        (4, december(3)),
        (3, None),
        (None, december(3)),
        (None, None),
        (1, december(1)),
    ]
    table = make_history_table(
        folder,
        [
            make_exposure(ld_seq_nbr=sequence, process_dt=day)
            for sequence, day in history
        ],
    )
    (tmp_path / "nobody.txt").write_text("")
    stamp = RunStamp.at(3, TODAY, time(15))
    report = load.run_on_demand_load(
        sources,
        table,
        str(tmp_path / "nobody.txt"),
        ON_DEMAND_DATES,
        stamp,
        KEEP_THREE_LOADS,
    )
    assert (report.client_rows, report.linear_rows, report.streaming_rows) == (0, 0, 0)
    assert count_rows_by_load(table) == Counter(
        [(4, december(3)), (None, december(3)), (None, None)]
    )


def test_run_date_without_calendar_window_delivers_previous_load(
    sources, table, folder
):
    weekly_load = Load.weekly(sources, RunStamp.at(100, date(2030, 1, 1), time(6)))
    delivery = unload.load_and_deliver(weekly_load, table, folder / "outbox")
    assert values(read_delivery(delivery), "campaign") == ["C1"]


def test_ambiguous_calendar_fails_load_before_modifying_table(spark, table):
    conflicting_day = make.make_calendar_day(
        date(2024, 1, 20), clndr_week_start_dt=None
    )
    snapshot_before = table.snapshot()
    with pytest.raises(AmbiguousCalendarError):
        load.run_weekly_load(
            warehouse(spark, plus={"ref_dims": [conflicting_day]}), table, WEEKLY_RUN
        )
    assert table.snapshot() == snapshot_before


def test_backfill_runs_in_date_order_and_skips_completed_loads(sources, table):
    def backfill(**kwargs):
        reports = load.backfill_weekly_loads(
            sources, ExtractTable(table.folder), MISSED_WEEKLY_RUNS[::-1], **kwargs
        )
        return [report.stamp.sequence for report in reports]

    assert backfill(max_loads=2) == [100, 101]
    assert backfill() == [102]
    assert backfill() == []
    assert values(table.read(), "ld_seq_nbr") == [2, 3, 4, 101, 101, 102, 102]

    extract_table.roll_back(table, 102)
    assert backfill() == [102]


def test_expiry_and_rollback_preserve_nulls_and_are_idempotent(folder):
    history = [
        (1, december(1)),
        (None, december(1)),
        (1, None),
        (2, december(2)),
        (3, december(2)),
        (2, None),
    ]
    table = make_history_table(
        folder,
        [
            make_exposure(ld_seq_nbr=sequence, process_dt=day)
            for sequence, day in history
        ],
    )
    assert extract_table.expire_history(table, 3) == [december(1)]
    extract_table.roll_back(table, 2)
    assert count_rows_by_load(table) == Counter([(1, None), (3, december(2))])

    snapshot_before_rerun = table.snapshot()
    extract_table.expire_history(table, 3)
    extract_table.roll_back(table, 2)
    assert table.snapshot() == snapshot_before_rerun


def test_history_is_imported_only_once(table, sources):
    with pytest.raises(ValueError):
        extract_table.import_history(table, sources.history)


@pytest.mark.parametrize(("loads", "is_sorted"), [(2, False), (40, True)])
def test_large_history_import_avoids_sort_unless_it_has_many_loads(
    spark, folder, loads, is_sorted
):
    partitions = [
        (None, None),
        (None, december(1)),
        (-1, None),
        *((sequence, december(1)) for sequence in range(loads)),
    ]
    records = [
        make_exposure(ld_seq_nbr=sequence, process_dt=day)
        for sequence, day in partitions * 2
    ]
    history_df = source(spark, "exposure_history", records)
    table = ExtractTable(folder / "extract")
    partition_by_patch = patch.object(
        DataFrameWriter,
        "partitionBy",
        autospec=True,
        side_effect=DataFrameWriter.partitionBy,
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), partition_by_patch as partition_by_spy:
        extract_table.import_history(table, history_df)
    assert partition_by_spy.called == is_sorted
    assert row_multiset(table.read()) == row_multiset(history_df)
    assert Counter(
        (part["ld_seq_nbr"], part["process_dt"]) for part in table.snapshot().parts
    ) == Counter(partitions)


def test_import_failing_in_one_load_leaves_no_files(spark, table, folder):
    failing_expr = F.when(
        F.col("ld_seq_nbr") == 2, F.raise_error("made up for the test")
    ).otherwise(F.col("bgid"))
    target_table = ExtractTable(folder / "copy")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), pytest.raises(
        Exception, match="made up"
    ):
        extract_table.import_history(
            target_table, table.read().withColumn("bgid", failing_expr)
        )
    assert (target_table.snapshot().version, read_stored_households(target_table)) == (
        0,
        set(),
    )


def test_purge_deletes_retired_households_from_table_and_storage(spark, folder):
    history = [(1, "H9"), (1, "H9"), (1, "former"), (1, "-1"), (None, "h9"), (2, "H9")]
    table = make_history_table(
        folder,
        [make_exposure(ld_seq_nbr=sequence, bgid=bgid) for sequence, bgid in history],
    )
    unaffected_parts = table.snapshot().where(lambda part: part["ld_seq_nbr"] == 2)
    xref_df = source(
        spark,
        "subscriber_records",
        [make.xref(), make.xref(), make.xref(bgid="former", curr_flg="N")],
    )

    assert extract_table.purge_retired_households(table, xref_df) == ([], [])
    assert rows(table.read(), "ld_seq_nbr", "bgid") == [
        (1, "-1"),
        (1, "H9"),
        (1, "H9"),
        (2, "H9"),
    ]
    assert set(unaffected_parts) < set(table.snapshot().parts)
    assert read_stored_households(table) == {"H9", "-1"}

    purged_snapshot = table.snapshot()
    extract_table.purge_retired_households(table, xref_df)
    assert table.snapshot() == purged_snapshot


def test_purge_reports_only_superseded_and_unpublished_paths_with_purged_rows(
    spark, sources, folder
):
    history = [(1, "H9"), (1, "former"), (2, "H9"), (3, "former"), (None, "former")]
    table = make_history_table(
        folder,
        [make_exposure(ld_seq_nbr=sequence, bgid=bgid) for sequence, bgid in history],
    )
    affected_paths = [
        table.path_of(part)
        for part in table.snapshot().parts
        if part["ld_seq_nbr"] != 2
    ]
    for sequence in (2, 3):
        extract_table.roll_back(table, sequence)
    _, (staged_part,) = (
        table.stage(source(spark, "exposure_history", [make_exposure(bgid=bgid)]))
        for bgid in ("H9", "former")
    )

    pending_cleanup = extract_table.purge_retired_households(
        ExtractTable(table.folder), sources.xref
    )
    assert pending_cleanup == (affected_paths, [table.path_of(staged_part)])
    assert values(table.read(), "bgid") == ["H9"]
    for path in (*pending_cleanup.superseded, *pending_cleanup.unpublished):
        shutil.rmtree(path)
    assert read_stored_households(table) == {"H9"}
    assert extract_table.purge_retired_households(
        ExtractTable(table.folder), sources.xref
    ) == ([], [])


@pytest.mark.parametrize(("threshold", "rows_travel"), [("1k", False), ("-1", True)])
def test_purge_shuffles_rows_only_if_retired_ids_cannot_be_broadcast(
    spark, folder, threshold, rows_travel
):
    current_bgids = [f"H{i}" for i in range(10_000)]
    table = make_history_table(
        folder,
        [
            make_exposure(bgid=bgid)
            for bgid in (*current_bgids, "former", "former", "-1", "-1", None)
        ],
    )
    xref_df = source(
        spark, "subscriber_records", [make.xref(bgid=bgid) for bgid in current_bgids]
    )
    shuffles = track_write_shuffles(table)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert extract_table.purge_retired_households(table, xref_df) == ([], [])
    assert row_multiset(table.read(), "bgid") == Counter(
        zip([*current_bgids, "-1", "-1", None])
    )
    assert any("spot_name" in columns for columns in shuffles) == rows_travel


def test_neither_attempt_of_restarted_load_shuffles_text_columns_with_linear_views(
    spark, folder
):
    sources = warehouse(
        spark,
        tuning_events=[
            make.make_tuning_event(),
            make.make_tuning_event(),
            make.stretch(0, 30),
        ],
        ott_events=[],
    )
    table = make_history_table(folder, [make_exposure()])
    reopened_table = ExtractTable(table.folder)
    shuffles_by_attempt = [
        track_write_shuffles(table),
        track_write_shuffles(reopened_table),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert load.stage_load(Load.weekly(sources, WEEKLY_RUN), table).parts
        assert values(table.read(), "ld_seq_nbr") == [1]
        load.run_weekly_load(sources, reopened_table, WEEKLY_RUN)
    assert rows(reopened_table.read(), "ld_seq_nbr", "impression_contribution") == [
        (1, 1),
        (100, 0.5),
        (100, 1),
    ]
    for shuffles in shuffles_by_attempt:
        assert shuffles and not any(
            {"bgid", "spot_name"} <= columns for columns in shuffles
        )


def test_single_partition_load_avoids_sort_on_partition_columns(sources, table, capsys):
    with patch.object(table, "stage", wraps=table.stage) as stage_spy:
        staged_load = load.stage_load(Load.weekly(sources, WEEKLY_RUN), table)
    assert row_multiset(table.read(staged_load.parts), "ld_seq_nbr", "process_dt") == {
        (100, TODAY): 2
    }
    assert stage_spy.call_count == 2
    for call in stage_spy.call_args_list:
        call.args[0].sortWithinPartitions(*table.partition_by).explain()
        plan = capsys.readouterr().out
        assert (
            "Physical Plan" in plan
            and "Sort [process_dt" not in plan
            and "Sort [ld_seq_nbr" not in plan
        )
