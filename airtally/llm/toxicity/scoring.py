"""Fit the toxicity model and score documents with it."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.support.steps import broadcast_if_small, stored
from airtally.llm.support.texts import sanitize_text, make_text_udf
from airtally.llm.toxicity.cues import NoisyOrModel, fit_noisy_or_model
from airtally.llm.toxicity.decoder import deobfuscate
from airtally.llm.toxicity.language_model import CharacterModel, fit_character_model
from airtally.sources.workspace import create_workspace

_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text and a noisy-OR classifier for scoring the result."""

    characters: CharacterModel
    cues: NoisyOrModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_candidates: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier trains on at most ``max_examples`` labelled ids, sampled by hash, and selects from
    ``max_candidates`` features. Null ids and labels are ignored, and an id is toxic if any of its
    labels is. Examples are deduplicated by label and MinHash, which removes exact duplicates and most
    near-duplicates. Without toxic examples, no features are selected and every score is low.
    """

    def hash_shingle(_: Column, index: Column) -> Column:
        return F.xxhash64(F.slice("words", index + 1, _SHINGLE_WORDS))

    char_model = fit_character_model(docs)
    with create_workspace(docs.sparkSession) as workspace:
        sampled_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = (
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(broadcast_if_small(stored(sampled_labels, workspace)), "doc_id")
            .withColumn("words", F.explode(F.array(F.split("text", " "))))
            .groupBy(F.array_min(F.transform("words", hash_shingle)), "toxic")
            .agg(F.min("text").alias("text"))
            .select(
                F.xxhash64("text").alias("fingerprint"),
                deobfuscated_text(char_model).alias("text"),
                "toxic",
            )
        )
        return ToxicityModel(
            char_model, fit_noisy_or_model(stored(examples, workspace), max_candidates)
        )


def deobfuscated_text(char_model: CharacterModel) -> Column:
    """Return the ``text`` column as lower-case words, with leetspeak, spacing and repetition normalised."""
    return make_text_udf(lambda texts: deobfuscate(texts, char_model), "string")(
        sanitize_text()
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the document is toxic, based only on ``text``.

    Null and empty texts get the baseline score of a text with no matching features. Identical texts
    get identical scores, and an empty input returns an empty DataFrame.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.cues.score(deobfuscate(texts, model.characters))),
        "double",
    )
    return docs.withColumn("score", score_udf(sanitize_text()))
