"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve their input columns. Stage outputs are materialized as Parquet in the shared folder, so
losing an executor recomputes at most part of the current stage. Every stage reads texts without
truncation, accepts nulls in any column and extra columns of any name, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import recipe
from airtally.llm.jaccard_join import drop_near_duplicates
from airtally.llm.mixing import apply_mix
from airtally.llm.pii.detection import fit_span_classifier, redact_text
from airtally.llm.support.steps import stored
from airtally.sources.workspace import create_workspace, own_workspaces


def filter_quality(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    A score equal to the threshold passes. Duplicate rows are either all kept or all dropped.
    """
    input_df = docs_df.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        recipe.score_quality(input_df, recipe.read_table(spark, data_dir, "labels"))
        .where("kept")
        .select("row.*")
    )


def deduplicate(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Null IDs sort last, and identical rows collapse to one. Null and empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs_df, width=5, percent=80)


def redact_personal_data(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, and ``n_chars`` is recomputed if present.

    Texts without PII, including null and empty texts, are unchanged.
    """
    redacted_df = docs_df.withColumn("text", redact_text(fit_span_classifier(docs_df)))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs_df.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times to reach the target source weights. Copies keep their ID.

    Null is a separate source, null and empty texts have zero weight, and duplicate rows are sampled individually.
    """
    return apply_mix(docs_df, recipe.build_mix_plan(docs_df))


def pack_sequences(spark: SparkSession, docs_df: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each chunk of token IDs a position in a sequence.

    A null or empty text yields one chunk holding the end token. Only texts longer than a sequence are split.
    """
    return recipe.pack_corpus(docs_df)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final output is retained in the shared folder."""
    docs_df = recipe.read_table(spark, data_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = create_workspace(spark)
        with own_workspaces():
            docs_df = stored(stage(spark, docs_df, data_dir), workspace)
        if previous_workspace:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs_df
