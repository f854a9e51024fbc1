from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from airtally.sources import merging, workspace
from airtally.sources.folders import StagingFolder, Folder
from airtally.sources.schemas import AD_ORDERS, to_ddl
from airtally.sources.table import CommitConflictError, Table
from airtally.sources.warehouse import Warehouse
from tests.builders import make_df, rows, settings

SCHEMA = {"day": "date", "key": "bigint", "note": "string"}
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(folder):
    return Table(folder / "a table", SCHEMA, ["day"])


@pytest.fixture
def records(spark):
    return lambda *tuples: make_df(spark, to_ddl(SCHEMA), tuples)


def test_staged_rows_are_invisible_until_committed(table, records):
    parts = table.stage(records((MONDAY, 1, "a"), (None, 2, "b")))
    assert {part["day"] for part in parts} == {MONDAY, None}
    assert rows(table.read()) == []
    table.commit(table.snapshot(), add=parts)
    assert rows(table.read()) == [(None, 2, "b"), (MONDAY, 1, "a")]
    assert table.read().dtypes == list(SCHEMA.items())


def test_reads_have_snapshot_isolation(table, records):
    first_snapshot = table.commit(
        table.snapshot(), add=table.stage(records((MONDAY, 1, "old")))
    )
    snapshot_df = table.read()
    table.commit(
        first_snapshot,
        add=table.stage(records((MONDAY, 1, "new"))),
        drop=first_snapshot.parts,
    )
    assert rows(snapshot_df, "note") == [("old",)]
    assert rows(table.read(), "note") == [("new",)]


def test_exactly_one_concurrent_commit_succeeds_per_version(table):
    def try_commit(base_snapshot, writer_id):
        try:
            return table.commit(base_snapshot, progress={"writer": writer_id})
        except CommitConflictError:
            return None

    for _ in range(5):
        with ThreadPoolExecutor(8) as pool:
            results = list(pool.map(try_commit, [table.snapshot()] * 8, range(8)))
        assert list(filter(None, results)) == [table.snapshot()]
    assert len(list(Path(table.folder.path).rglob("commit.json"))) == 5


def test_publish_conflict_leaves_published_folder_unchanged(folder):
    class AlwaysMissingFolder(Folder):
        def exists(self):
            return False

    first_staging = StagingFolder.inside(folder)
    second_staging = StagingFolder.inside(folder)
    first_staging.write_text("who", "winner")
    second_staging.write_text("who", "loser")
    assert first_staging.publish_as(folder / "prize")
    assert not second_staging.publish_as(
        AlwaysMissingFolder(folder.spark, (folder / "prize").path)
    )
    assert (folder / "prize").glob("*") == ["who"]
    assert (folder / "prize").read_text("who") == "winner"
    assert second_staging.read_text("who") == "loser"


def test_failed_write_cleans_up_staged_files(table, spark):
    failing_df = (
        spark.range(4)
        .select(F.lit(MONDAY), "id", F.raise_error("disk on fire"))
        .toDF(*SCHEMA)
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.stage(failing_df, regroup=False)
    assert (table.folder / "data").glob("*") == []


def test_discard_removes_only_unreferenced_parts_from_same_run(table, records):
    first_snapshot = table.commit(
        table.snapshot(), add=table.stage(records((MONDAY, 1, "a"), (TUESDAY, 2, "b")))
    )
    monday_parts = first_snapshot.where(lambda part: part["day"] == MONDAY)
    table.commit(first_snapshot, drop=monday_parts)

    later_run_table = Table(table.folder, SCHEMA, ["day"])
    later_run_table.discard(first_snapshot.parts)
    assert later_run_table.superseded_parts() == monday_parts

    table.discard(first_snapshot.parts)
    assert table.superseded_parts() == []
    assert rows(table.read()) == [(TUESDAY, 2, "b")]


def test_writer_removes_its_superseded_parts_after_grace_period(table, records):
    table.reader_grace = timedelta(0)
    for note in "ab":
        merging.upsert(table, records((MONDAY, 1, note)), ["key"])
    assert table.superseded_parts() == []
    assert rows(table.read()) == [(MONDAY, 1, "b")]


def test_many_small_appends_are_compacted(table, records):
    for key in range(3):
        merging.append_new_rows(table, records((MONDAY, key, "")), compact_at=2)
    assert len(table.snapshot().parts) == 1
    assert rows(table.read(), "key") == [(0,), (1,), (2,)]


def test_staging_folder_rejects_path_traversal(folder):
    with pytest.raises(ValueError):
        StagingFolder.inside(folder) / "../neighbour"


def test_append_new_rows_treats_nulls_as_equal(table, records):
    merging.append_new_rows(table, records((MONDAY, 1, None), (None, None, "")))
    merging.append_new_rows(
        table,
        records((MONDAY, 1, None), (None, None, ""), (MONDAY, 1, ""), (None, 0, "")),
    )
    assert rows(table.read()) == [
        (None, None, ""),
        (None, 0, ""),
        (MONDAY, 1, None),
        (MONDAY, 1, ""),
    ]


def test_small_batch_is_deduplicated_against_table_too_large_to_broadcast(
    spark, table, records
):
    merging.append_new_rows(
        table, records(*((MONDAY, key, None) for key in range(20_000)))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merging.append_new_rows(
            table, records((MONDAY, 7, None), (MONDAY, 7, ""), (MONDAY, -1, None))
        )
    assert table.read().count() == 20_002


def test_large_batch_is_appended_without_repartitioning(spark, table):
    def make_batch(start, end):
        keys = spark.range(start, end, 1, 2).withColumnRenamed("id", "key")
        return keys.withColumns({"day": F.lit(MONDAY), "note": F.lit("a")})

    merging.append_new_rows(table, make_batch(0, 20_010))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        for _ in range(2):
            merging.append_new_rows(table, make_batch(20_000, 40_000))
    grouped_by_file = (
        table.read(table.snapshot().parts[1:])
        .withColumn("file", F.input_file_name())
        .groupBy("file")
    )
    file_stats = grouped_by_file.agg(F.min("key"), F.max("key"), F.count("*")).drop(
        "file"
    )
    assert rows(file_stats) == [(20_010, 29_999, 9_990), (30_000, 39_999, 10_000)]


def test_new_row_is_appended_despite_hash_collision(spark, folder):
    table = Table(folder, {"a": "bigint", "b": "bigint"})
    merging.append_new_rows(
        table, spark.range(20_000).selectExpr("id AS a", "bigint(null) AS b")
    )
    batch = make_df(spark, "a int, b int", [(7, None), (None, 7)])
    assert batch.select(F.xxhash64("a", "b")).distinct().count() == 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merging.append_new_rows(table, batch)
    assert rows(table.read().where("a = 7 OR b = 7")) == [(None, 7), (7, None)]


def test_upsert_rewrites_only_affected_partitions(table, records):
    merging.upsert(
        table,
        records((MONDAY, 1, "a"), (TUESDAY, 2, "b"), (TUESDAY, 3, "c")),
        ["day", "key"],
    )
    monday_parts = table.snapshot().where(lambda part: part["day"] == MONDAY)
    merging.upsert(table, records((TUESDAY, 2, "B"), (TUESDAY, 4, "d")), ["day", "key"])
    assert rows(table.read(), "key", "note") == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert set(monday_parts) < set(table.snapshot().parts)


def test_append_missing_occurrences_preserves_duplicates_and_is_idempotent(
    table, records
):
    for _ in range(2):
        merging.append_missing_occurrences(
            table, records((MONDAY, 1, "a"), (MONDAY, 1, "a"))
        )
    assert rows(table.read()) == [(MONDAY, 1, "a")] * 2


def test_materialized_results_use_checkpoint_dir_and_are_deleted_after_run(spark):
    with workspace.own_workspaces():
        materialized_df = workspace.materialize(spark.range(3))
        file_path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert materialized_df.count() == 3
    assert not file_path.exists()


def test_cluster_session_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    monkeypatch, tmp_path
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_folder = workspace.get_shared_folder(
        SimpleNamespace(conf={}, sparkContext=spark_context)
    )
    assert checkpoint_dirs == [shared_folder.path]
    assert Path(shared_folder.path).parent == tmp_path


def test_nested_cache_context_does_not_unpersist_outer_cache(spark):
    with workspace.cached(spark.range(5)) as df:
        with workspace.cached(df):
            df.count()
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_catalog_tables_are_cast_to_declared_schema(spark):
    raw_orders = make_df(
        spark,
        "extra int, ctrc_nbr int, cust_id int, regn_nm string, ord_nbr int",
        [(0, 5, 1, "N", 2)],
    )
    raw_orders.createOrReplaceGlobalTempView("ad_orders")
    orders = Warehouse.from_catalog(spark, "global_temp").orders
    assert orders.dtypes == list(AD_ORDERS.items())
    assert rows(orders) == [(2, "N", 1, "5")]
