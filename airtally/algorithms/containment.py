"""Substring join: match texts to the patterns they contain, without a cross join.

Each pattern has an *anchor*, its longest substring with no ``%`` and at most one ``_``. The anchor's
*shape* is its length and the position of that ``_``. A group has few shapes regardless of its number
of patterns. Each text is exploded into its distinct substrings for every shape in its group, and an
equi-join of substrings to anchors finds the matches. Substrings are shuffled without the full text,
so the cost grows with the combined length of the texts and patterns. The anchor is part of the join
key, so a large group is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import repartition_for_explode

_ANCHOR_SHAPE_COLUMNS = ("_width", "_blank")


def join_on_substring(
    texts: DataFrame,
    patterns: DataFrame,
    group: str,
    text_columns: Sequence[str],
    pattern_column: str,
    wildcards: bool = True,
) -> DataFrame:
    """Return the distinct row pairs in the same ``group`` where any text column contains the pattern.

    The result has the columns of both inputs, except ``text_columns``.
    With ``wildcards``, ``%`` matches any sequence of characters and ``_`` any single character.
    Matching is case-sensitive. An empty pattern matches every text, and null matches nothing.
    """
    pattern = F.col(pattern_column)
    passthrough_columns = [name for name in texts.columns if name not in text_columns]
    texts, id_columns = texts.withColumn("_digest", F.xxhash64(*text_columns)), [
        *passthrough_columns,
        "_digest",
    ]
    anchored_patterns = (
        patterns.where(pattern.isNotNull())
        .withColumn("_anchor", _anchor(pattern) if wildcards else pattern)
        .withColumns(
            {
                "_width": F.length("_anchor"),
                "_blank": F.instr("_anchor", "_") if wildcards else F.lit(0),
            }
        )
    )
    anchor_shapes = anchored_patterns.groupBy(group, *_ANCHOR_SHAPE_COLUMNS).agg(
        F.min("_anchor").alias("_lowest"), F.max("_anchor").alias("_highest")
    )
    texts_with_shapes = repartition_for_explode(
        texts.join(anchor_shapes, group), *id_columns
    )
    substrings = texts_with_shapes.select(
        *id_columns,
        *_ANCHOR_SHAPE_COLUMNS,
        F.explode(_extract_candidate_substrings(text_columns)).alias("_anchor"),
    )
    matches = substrings.join(
        anchored_patterns, [group, *_ANCHOR_SHAPE_COLUMNS, "_anchor"]
    )
    if wildcards:
        matches = _verify_matches(matches, texts, id_columns, text_columns, pattern)
    return matches.select(
        *dict.fromkeys([*passthrough_columns, *patterns.columns])
    ).distinct()


def _anchor(pattern: Column) -> Column:
    """Extract the pattern's anchor. Ties go to the later segment, since serial numbers differ at the end."""
    segments = F.transform(
        F.regexp_extract_all(pattern, F.lit("[^%_]*_?[^%_]*"), 0),
        lambda segment, index: F.struct(
            F.length(segment), index, segment.alias("stretch")
        ),
    )
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return F.when(has_wildcard, F.array_max(segments)["stretch"]).otherwise(pattern)


def _extract_candidate_substrings(text_columns: Sequence[str]) -> Column:
    """Extract a row's distinct substrings between its shape's min and max anchors; others cannot match.

    A regular expression finds them in one pass, whereas ``substr`` would rescan from the start each time.
    """
    lookahead_regex = F.when(F.col("_width") == 0, r"\A()").otherwise(
        F.format_string("(?s)(?=(.{%d})).", "_width")
    )
    substrings = F.flatten(
        F.array_compact(
            F.array(
                *(F.regexp_extract_all(name, lookahead_regex) for name in text_columns)
            )
        )
    )
    masked = F.transform(
        substrings, lambda substring: F.overlay(substring, F.lit("_"), "_blank")
    )
    candidates = F.when(F.col("_blank") > 0, masked).otherwise(substrings)
    return F.array_distinct(
        F.filter(
            candidates,
            lambda substring: substring.between(F.col("_lowest"), F.col("_highest")),
        )
    )


def _verify_matches(
    matches: DataFrame,
    texts: DataFrame,
    id_columns: Sequence[str],
    text_columns: Sequence[str],
    pattern: Column,
) -> DataFrame:
    """Join back the texts and check the full pattern, only where the anchor does not cover all of it."""
    needs_verification = F.col("_anchor") != F.btrim(pattern, F.lit("%"))
    like_pattern = F.concat(
        F.lit("%"), F.replace(pattern, F.lit("\\"), F.lit("\\\\")), F.lit("%")
    )
    full_texts = texts.select(
        F.struct(*id_columns).alias("_identity"), F.array(*text_columns).alias("_texts")
    )
    joined = matches.join(
        full_texts,
        (F.struct(*id_columns) == F.col("_identity")) & needs_verification,
        "left",
    )
    return joined.where(
        ~needs_verification
        | F.exists("_texts", lambda text: F.like(text, like_pattern))
    )
