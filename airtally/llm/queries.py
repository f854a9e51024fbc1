"""Named queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm import recipe
from airtally.llm.jaccard_join import cluster_near_duplicates
from airtally.llm.pii.detection import fit_span_classifier, with_pii_spans
from airtally.llm.recipe import read_table
from airtally.llm.repeats.removal import remove_repeats
from airtally.llm.token_files import read_documents, write_token_files
from airtally.llm.tokens import Vocabulary
from airtally.llm.top_k import quantize_vector, top_inner_products
from airtally.llm.toxicity.scoring import fit_toxicity_model, with_toxicity
from airtally.sources.workspace import create_workspace


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return removal statistics per document."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=5, percent=80
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, quantized to steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sampled_words = F.col("size") * F.col("copies")
    plan = recipe.build_mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return recipe.pack_corpus(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and flag scores of at least 0.7. Labels for a third of the ids are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    is_toxic = (F.col("score") >= 0.7).cast("int")
    return with_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", is_toxic.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, along with per-kind counts and a digest of its base spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["base"])
    return with_pii_spans(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return recipe.score_quality(docs, read_table(spark, data_dir, "labels")).drop(
        "text"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Arrow token files, and read back each document's offset, length and checksum."""
    output_dir = create_workspace(spark).path
    vocabulary = Vocabulary.load(recipe.TOKENIZER_FILE, end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
