"""Production settings shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtally.llm.mixing import plan_mix, round_robin_weights
from airtally.llm.packing import pack_documents
from airtally.llm.quality import fit_likelihood_ratios, with_quality
from airtally.llm.support.steps import repartition_small_input
from airtally.llm.tokens import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return repartition_small_input(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality metrics and filter flags, using documents labelled ``quality = 1`` as the trusted set."""
    return with_quality(docs, fit_likelihood_ratios(docs, labels.where("quality = 1")))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Allocate the total word count across sources by weights 1, 2, 3, 1, ..., with at most three copies per document."""
    return plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), budget_share=1.0, max_copies=3
    )


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens, using id 0 as the end-of-document token."""
    return pack_documents(
        docs, Vocabulary.load(TOKENIZER_FILE, end_id=0), capacity=2048
    )
