import csv
import gzip
import io
import random
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from airtally.operators.history import format_for_delivery
from airtally.plans import unload
from airtally.plans.extract_table import UnknownLoadError
from airtally.plans.reconcile import bad_records_table, reconcile
from airtally.sources.delivery_files import (
    DeliveryConflictError,
    HeaderMismatchError,
    get_latest_delivery,
    read_delivery,
)
from tests.builders import at, row_multiset, make_exposure, rows, seen, source, values


@pytest.fixture
def extract(spark):
    return lambda records: source(spark, "exposure_history", records)


def list_data_files(delivery):
    return sorted(Path(delivery.path).rglob("*.csv.gz"))


def read_delivery_text(delivery):
    return "".join(
        gzip.decompress(file.read_bytes()).decode()
        for file in list_data_files(delivery)
    )


def test_delivery_files_match_expected_csv_format(extract, folder):
    row = seen(
        at(microseconds=999_999),
        campaign=None,
        client_name='Say "hi", \\o/',
        client_id="",
        station=" x ",
    )
    delivery = unload.unload(
        extract([row, make_exposure(ld_seq_nbr=0), make_exposure(ld_seq_nbr=None)]),
        folder,
    )
    assert read_delivery_text(delivery) == (
        ',LINEAR,CLASSIC,"Say ""hi"", \\o/","",501,H1, x ,1,Sale,30,'
        "2024-01-10 12:00:00,-6,2024-01-10 12:00:00,1.000000\n"
    )
    assert delivery.read_text("header.csv") == (
        "CAMPAIGN,PRODUCT,CHANNEL,CLIENT_NAME,CLIENT_ID,GEOGRAPHY,BGID,STATION,SPOT_ID,SPOT_NAME,"
        "SPOT_LENGTH,SPOT_START_TS,UTC_OFFSET,TIMESTAMP,IMPRESSION_CONTRIBUTION\n"
    )


def test_quoted_text_distinguishes_null_from_empty_string(extract, folder):
    text_fields = dict(
        campaign="\ufeffC", client_name=None, client_id="", station=' a"\n'
    )
    row = seen(
        None, **text_fields, spot_id=None, impression_contribution=Decimal("-0.1")
    )
    assert read_delivery_text(
        unload.unload(extract([row]), folder, enclose_text=True)
    ) == (
        '"\ufeffC","LINEAR","CLASSIC",,"","501","H1"," a""\n",,"Sale",30,"2024-01-10 12:00:00",-6,,-0.100000\n'
    )


@pytest.mark.parametrize("enclose_text", [False, True])
def test_arbitrary_text_round_trips_with_spark_and_python_csv_readers(
    extract, folder, enclose_text
):
    rng = random.Random(8)

    def make_fuzz_text():
        """Return a random string of CSV edge-case characters, or occasionally None."""
        characters = rng.choices("\",\n\r\\ \t#'aé\0\u2028😀", k=rng.randint(0, 5))
        return None if rng.random() < 0.1 else "".join(characters)

    texts = [
        (make_fuzz_text(), make_fuzz_text(), make_fuzz_text()) for _ in range(3000)
    ] + [("null", "NULL", "\\N"), ("x" * 200_000, "", "")]
    numeric_fields = dict(
        spot_id=Decimal("9" * 38), impression_contribution=Decimal("-0.000001")
    )
    load_df = extract(
        [
            make_exposure(campaign=a, client_name=b, client_id=c, **numeric_fields)
            for a, b, c in texts
        ]
    )
    delivery = unload.unload(load_df, folder, enclose_text=enclose_text)
    assert row_multiset(read_delivery(delivery)) == row_multiset(
        format_for_delivery(load_df)
    )

    csv.field_size_limit(1_000_000)
    reader = csv.reader(io.StringIO(read_delivery_text(delivery), newline=""))
    expected = Counter(tuple(text or "" for text in row) for row in texts)
    assert Counter((record[0], record[3], record[4]) for record in reader) == expected


def test_leading_byte_order_mark_is_quoted(extract, folder):
    assert read_delivery_text(
        unload.unload(extract([make_exposure(campaign="\ufeffC1")]), folder)
    ).startswith('"\ufeffC1",')


def test_leading_byte_order_mark_round_trips(extract, folder):
    delivery = unload.unload(extract([make_exposure(campaign="\ufeffC1")]), folder)
    assert values(read_delivery(delivery), "campaign") == ["\ufeffC1"]


def test_no_file_exceeds_the_size_limit(extract, folder):
    rng = random.Random(9)
    load_df = extract(
        [make_exposure(spot_name=rng.randbytes(100).hex()) for _ in range(200)]
    ).coalesce(1)
    delivery = unload.unload(load_df, folder, max_file_bytes=10_000)
    assert max(file.stat().st_size for file in list_data_files(delivery)) <= 10_000
    assert row_multiset(read_delivery(delivery)) == row_multiset(
        format_for_delivery(load_df)
    )
    with pytest.raises(ValueError, match="single row"):
        unload.unload(load_df, folder, max_file_bytes=100)


def test_unload_is_idempotent_and_rejects_conflicting_data(extract, folder):
    records = [make_exposure(campaign=name) for name in "aab"]
    first_delivery = unload.unload(extract(records), folder)
    assert (
        unload.unload(extract(records[::-1]).repartition(3), folder).path
        == first_delivery.path
    )
    with pytest.raises(DeliveryConflictError, match="empty outbox"):
        unload.unload(extract(records[1:]), folder)
    assert sorted(line[0] for line in read_delivery_text(folder).splitlines()) == [
        "a",
        "a",
        "b",
    ]

    second_delivery = unload.unload(
        extract([make_exposure(campaign="second", ld_seq_nbr=2)]), folder
    )
    assert get_latest_delivery(folder).path == second_delivery.path
    assert values(read_delivery(second_delivery), "campaign") == ["second"]


def test_unknown_sequence_raises_error(extract, folder):
    with pytest.raises(UnknownLoadError):
        unload.unload(extract([make_exposure()]), folder, sequence=404)
    assert folder.glob("*") == []


def test_failed_unload_leaves_outbox_empty(extract, folder):
    failing_df = (
        extract([make_exposure()])
        .repartition(2)
        .withColumn("station", F.raise_error("made up").cast("string"))
    )
    with pytest.raises(Exception, match="made up"):
        unload.unload(failing_df, folder)
    assert folder.glob("*") == []


def test_table_with_only_null_sequences_produces_empty_delivery(extract, folder):
    assert (
        rows(
            read_delivery(
                unload.unload(extract([make_exposure(ld_seq_nbr=None)]), folder)
            )
        )
        == []
    )


def test_validation_quarantines_invalid_rows_with_all_failure_reasons(extract, folder):
    invalid_row = seen(
        None,
        campaign="",
        client_id=None,
        bgid="-1",
        spot_id=None,
        impression_contribution=None,
    )
    boundary_rows = [
        make_exposure(campaign=" ", impression_contribution=Decimal(share))
        for share in ("0", "1", "1.000001")
    ]
    quarantine = unload.rejected_rows_table(folder / "quarantine")
    for _ in range(2):
        delivery = unload.unload_validated(
            extract([invalid_row, *boundary_rows]), folder / "outbox", quarantine
        )
    assert values(read_delivery(delivery), "impression_contribution") == [0, 1]
    assert values(quarantine.read(), "faults") == [
        "bad_share",
        "no_campaign,no_client,no_household,no_spot,no_time,bad_share",
    ]


def test_redelivery_writes_partition_and_manifest_row_per_product_and_day(
    extract, folder
):
    records = [
        seen(at(hours=11)),
        seen(at(), bgid="-1"),
        seen(at(hours=12)),
        seen(None, product="a/b=c"),
    ]
    delivery = unload.redeliver_by_day(
        extract([*records, make_exposure(ld_seq_nbr=2)]), 1, folder
    )
    assert rows(unload.read_manifest(delivery)) == [
        ("LINEAR", date(2024, 1, 10), 2, 1, 2),
        ("LINEAR", date(2024, 1, 11), 1, 1, 1),
        ("a/b=c", None, 1, 1, 1),
    ]
    assert len({file.parent for file in list_data_files(delivery)}) == 3
    assert {
        len(record) for record in csv.reader(io.StringIO(read_delivery_text(delivery)))
    } == {15}
    assert (
        rows(
            unload.read_manifest(unload.redeliver_by_day(extract(records), 404, folder))
        )
        == []
    )


def test_reconciliation_detects_missing_extra_and_malformed_records(extract, folder):
    table_rows = [
        make_exposure(),
        make_exposure(),
        make_exposure(campaign=None),
        make_exposure(ld_seq_nbr=2, spot_name='a\n"b",'),
    ]
    delivered_rows = [
        make_exposure(),
        make_exposure(campaign=""),
        make_exposure(campaign=""),
    ]
    deliveries = {
        1: unload.unload(extract(delivered_rows), folder),
        2: unload.unload(extract(table_rows), folder),
    }
    # Deliberately malformed records: too few fields, too many fields, and text in a numeric column.
    malformed_records = ["cut,off", "," * 15, "," * 8 + "word" + "," * 6]
    (Path(deliveries[1].path) / "data/broken.csv.gz").write_bytes(
        gzip.compress("\n".join(malformed_records).encode())
    )

    quarantine = bad_records_table(folder / "quarantine")
    assert rows(reconcile(extract(table_rows), deliveries, quarantine)) == [
        (1, 3, 3, 3, 2, 2, 3),
        (2, 1, 1, 0, 0, 0, 1),
    ]
    assert rows(quarantine.read()) == sorted(
        (record, 1) for record in malformed_records
    )


def test_reconciliation_rejects_mismatched_or_missing_header(extract, folder):
    (folder / "delivery").write_text("header.csv", "CAMPAIGN,PRODUCT\n")
    for name in ("delivery", "missing"):
        with pytest.raises(HeaderMismatchError):
            reconcile(
                extract([]),
                {1: folder / name},
                bad_records_table(folder / "quarantine"),
            )
