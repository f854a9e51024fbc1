"""Test that each corpus pipeline stage passes its output downstream. The email address is fictitious."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from airtally.llm.support.steps import stored
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.llm.tokenizing import get_reference_token_ids, unpack_token_ids


def write_tables(spark, data_dir, rows):
    docs = make_corpus_df(spark, rows, "source").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.where("doc_id < 40").selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def outputs(monkeypatch):
    """Capture the output schema and rows of each stage during a pipeline run."""
    captured = []

    def capture_output(stage):
        def wrapper(spark, docs, data_dir):
            result_df = stored(stage(spark, docs, data_dir))
            captured.append((result_df.dtypes, result_df.collect()))
            return result_df

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_output(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return captured


def test_pipeline_applies_every_stage(spark, tmp_path, outputs):
    rows = [
        *(
            (doc_id, generate_text(doc_id, 150), "ab"[doc_id % 5 == 0])
            for doc_id in range(60)
        ),
        (60, generate_text(3, 150), "a"),
        (61, generate_text(4, 150) + " ba", "b"),
        (62, generate_text(62, 400).replace(" ", "### "), "a"),
        (63, "ko ri " * 50, "a"),
        (64, generate_text(64, 150) + " ada@example.org", "b"),
        *((*row, None) for row in make_edge_case_rows(100)),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    schemas, (filtered, deduped, redacted, mixed, _) = zip(*outputs)
    assert (
        schemas[:4] == (spark.read.parquet(f"{data_dir}/documents.parquet").dtypes,) * 4
    )

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(filtered) == Counter([*range(62), 64, 103, 107, 107, 107, None])
    assert count_ids(filtered) - count_ids(deduped) == Counter([60, 61, 107])
    (changed,) = set(redacted) - set(deduped)
    assert count_ids(redacted) == count_ids(deduped)
    assert (changed.text, changed.n_chars) == (
        generate_text(64, 150) + " [EMAIL]",
        len(changed.text),
    )
    assert set(mixed) <= set(redacted) and count_ids(mixed)[64] == 3

    encoded = [(row.doc_id, get_reference_token_ids(row.text, 0)) for row in mixed]
    expected = Counter(
        (key, i, tokens[i : i + 2048])
        for key, tokens in encoded
        for i in range(0, len(tokens), 2048)
    )
    assert (
        Counter(
            (row.doc_id, row.start, unpack_token_ids(row.token_ids)) for row in chunks
        )
        == expected
    )


@pytest.fixture
def on_odd_rows(spark, tmp_path):
    """Provide a function that runs one stage on raw edge-case rows and returns its input and output rows."""
    rows = [
        (*row, ("a", "", None)[i % 3]) for i, row in enumerate(make_edge_case_rows(100))
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[0]])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in ("lang", "id", "has_id", "first", "copies")
        }
    )

    def run_stage(stage):
        result_df = stage(spark, docs, data_dir)
        assert (
            result_df.dtypes == docs.dtypes or stage is corpus_pipeline.pack_sequences
        )
        return docs.collect(), result_df.collect()

    return run_stage


def test_quality_stage_drops_edge_case_rows_with_too_few_words(on_odd_rows):
    input_rows, actual = on_odd_rows(corpus_pipeline.filter_quality)
    assert Counter(actual) == Counter(
        row for row in input_rows if len((row.text or "").split()) >= 10
    )


def test_deduplication_stage_keeps_each_edge_case_document_once(on_odd_rows):
    input_rows, actual = on_odd_rows(corpus_pipeline.deduplicate)
    assert set(actual) <= set(input_rows)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        {(row.doc_id, row.text) for row in input_rows}
    )


def test_redaction_stage_leaves_edge_case_rows_unchanged(on_odd_rows):
    input_rows, actual = on_odd_rows(corpus_pipeline.redact_personal_data)
    assert Counter(actual) == Counter(input_rows)


def test_mixing_stage_samples_edge_case_rows_at_most_three_times(on_odd_rows):
    input_rows, actual = on_odd_rows(corpus_pipeline.mix_sources)
    assert Counter(actual) <= Counter(input_rows * 3)
    small_source_rows = [
        row for row in input_rows if row.source != "a" and (row.text or "").strip()
    ]
    assert Counter(small_source_rows * 3) <= Counter(actual)


def test_packing_stage_places_every_token_of_edge_case_rows(on_odd_rows):
    input_rows, actual = on_odd_rows(corpus_pipeline.pack_sequences)
    assert Counter(row.doc_id for row in actual if row.piece == 0) == Counter(
        row.doc_id for row in input_rows
    )
    assert sum(row.length for row in actual) == sum(
        len(get_reference_token_ids(row.text, 0)) for row in input_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
