"""End-to-end tests that invoke the CLI commands as a scheduler would."""

from pathlib import Path

import pytest

from airtally.attribution.credits import CreditTable
from airtally.cli import main
from airtally.definitions import definition
from airtally.plans.extract_table import ExtractTable
from airtally.plans.unload import rejected_rows_table
from airtally.sources.delivery_files import read_delivery
from airtally.sources.folders import Folder
from airtally.streaming.feeds import Feed
from airtally.streaming.hourly import HourlyDelivery
from tests.builders import at, make_beacon, rows, source, values
from tests.comparison import assert_matches_sql, fetch_rows


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit status and returns its stdout lines."""

    def run_command(command_line, status=0):
        paths = {"sources": small_dir, "tmp": tmp_path, "extract": tmp_path / "extract"}
        assert main([arg.format(**paths) for arg in command_line.split()]) == status
        return capsys.readouterr().out.splitlines()

    run_command("init --sources {sources} --extract {extract}")
    return run_command


def test_on_demand_load_from_client_file(spark, run, small_dir, tmp_path):
    requested_customers = fetch_rows(
        "SELECT cust_nbr FROM crm_records WHERE kind = 'request' AND cust_nbr <> ''",
        small_dir,
    )
    (tmp_path / "clients.txt").write_text(
        "".join(f"{number}\n" for (number,) in requested_customers)
    )
    args = " --sources {sources} --extract {extract} --sequence 101 --clients {tmp}/clients.txt"
    args += " --start 2024-01-01 --end 2024-01-14"
    assert {"replaced_rows 0", "window_end 2024-01-14"} < set(run("preflight" + args))
    run("on-demand" + args + " --run-date 2024-01-24")
    (delivery,) = run("unload --extract {extract} --outbox {tmp}/outbox")
    assert_matches_sql(
        read_delivery(Folder(spark, delivery)),
        definition("ondemand_load_and_deliver"),
        small_dir,
    )


def test_maintenance_commands(run, folder):
    run("rollback --extract {extract} --sequence 99")
    assert 99 not in values(ExtractTable(folder / "extract").read(), "ld_seq_nbr")
    assert "2023-11-29" in run("expire --extract {extract} --history-limit 4")
    (delivery,) = run(
        "redeliver --extract {extract} --outbox {tmp}/outbox --sequence 98"
    )
    assert (Path(delivery) / "manifest").is_dir()
    assert all(
        Path(remaining_dir).is_dir()
        for remaining_dir in run(
            "purge --sources {sources} --extract {extract}", status=1
        )
    )


def test_backfill_into_empty_table_then_validated_unload(spark, run, folder):
    run("init --extract {tmp}/fresh")
    run(
        "backfill --sources {sources} --extract {tmp}/fresh --runs 2=2024-01-24 1=2024-01-17"
    )
    table = ExtractTable(folder / "fresh")
    assert set(values(table.read(), "ld_seq_nbr")) == {1, 2}

    (delivery,) = run(
        "unload --extract {tmp}/fresh --outbox {tmp}/outbox --quarantine {tmp}/faulty"
    )
    delivered_df = read_delivery(Folder(spark, delivery))
    rejected_df = rejected_rows_table(folder / "faulty").read()
    assert delivered_df.count() + rejected_df.count() == table.read_load(2).count()


def test_invalid_table_path_exits_without_delivery(run, folder):
    with pytest.raises(SystemExit, match="no extract table"):
        run("unload --extract {tmp}/extrcat --outbox {tmp}/outbox")
    assert not (folder / "outbox").exists()


@pytest.mark.parametrize("command", ["unload", "redeliver"])
def test_unknown_sequence_exits_without_delivery(run, folder, command):
    with pytest.raises(SystemExit, match="no load 404"):
        run(command + " --extract {extract} --outbox {tmp}/outbox --sequence 404")
    assert not (folder / "outbox").exists()


def test_attribution_and_lookalike_commands(spark, run, folder, small_dir):
    run("attribute --sources {sources} --extract {extract} --output {tmp}/credits")
    totals = CreditTable(folder / "credits").campaign_totals()
    assert_matches_sql(totals, definition("conversion_attribution"), small_dir)
    run("lookalikes --extract {extract} --output {tmp}/prospects --top 2")
    assert set(
        values(spark.read.parquet((folder / "prospects").path), "prospect_rank")
    ) == {1, 2}


def test_stream_and_query_commands(spark, run, folder):
    Feed(folder / "feeds/ott_events", "ott_events").send(
        source(spark, "ott_events", [make_beacon()])
    )
    run(
        "stream hourly-delivery --feeds {tmp}/feeds --output {tmp}/hourly --max-batch-bytes 1000000"
    )
    assert rows(HourlyDelivery(folder / "hourly").read()) == [(50, at(), 1, 0)]

    run("query history_cutoff --sources {sources} --output {tmp}/cutoff")
    assert spark.read.parquet((folder / "cutoff").path).columns == [
        "process_dt",
        "date_rank",
    ]
