"""Detect the licence of each file in a tree, either declared in the file or inherited from its directories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.algorithms.spreading import join_summary
from airtally.llm.licenses.matching import TemplateIndex, inverse_document_frequencies
from airtally.llm.licenses.templates import Templates, build_standard_templates
from airtally.llm.support.counting import aggregate_corpus_counts
from airtally.llm.support.steps import stored
from airtally.llm.support.texts import sanitize_text, make_text_udf

UNRECOGNISED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)


def scan_licenses(
    files: DataFrame, templates: Templates | None = None, threshold: float = 0.8
) -> DataFrame:
    """Return the licence for each row of ``files``, which must have ``doc_id``, ``path`` and ``text`` columns.

    ``license`` is the effective licence, ``similarity`` the cosine similarity of the match, and
    ``stated_in`` the path of the declaring file. ``inherited`` is true if the licence comes from a licence
    file, such as LICENSE or COPYING, in the nearest enclosing directory that has one. All four are null if
    no licence applies. A licence file that matches no template is ``NOASSERTION``; it overrides licences in
    parent directories unless its own directory has a recognised one. Multiple licence files in a directory
    are ranked by highest similarity, then by identifier.

    Null and empty texts declare no licence. Notices are detected anywhere in a text of any length. A null
    path inherits nothing, and extra slashes in a path are ignored. Duplicate rows get identical results,
    and empty input returns no rows.
    """
    index = TemplateIndex(
        build_standard_templates() if templates is None else templates
    )
    idf = inverse_document_frequencies(
        aggregate_corpus_counts(files, index.document_counts, len(index) + 1)
    )
    match_udf = make_text_udf(
        lambda texts: index.best_matches(texts, idf, threshold),
        "struct<license: string, similarity: double>",
    )
    matched_df = files.select(
        "doc_id",
        F.col("path").cast("string"),
        match_udf(sanitize_text()).alias("match"),
    )
    return _with_inherited_license(
        stored(matched_df.select("doc_id", "path", "match.*"))
    )


def _with_inherited_license(matched_df: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest enclosing directory that has a licence file."""
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    declared_license = F.coalesce("license", F.when(is_license_file, UNRECOGNISED))
    declaration = F.struct(
        declared_license.alias("license"),
        "similarity",
        F.col("path").alias("stated_in"),
    )
    dir_parts = F.array_remove(
        F.split(F.regexp_extract("path", "(?s)^(.*)/", 1), "/"), ""
    )
    files_df = matched_df.select(
        "doc_id",
        "path",
        dir_parts.alias("folder"),
        F.when(declared_license.isNotNull(), declaration).alias("own"),
    )

    sort_key = F.struct(
        -F.coalesce("own.similarity", F.lit(0.0)), "own.license", "path"
    )
    dir_licenses_df = (
        files_df.where(is_license_file)
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min_by("own", sort_key).alias("terms"))
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    dir_ancestors_df = (
        files_df.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    nearest_license_df = (
        join_summary(dir_ancestors_df, dir_licenses_df, ["ancestor"])
        .groupBy("folder")
        .agg(F.max_by("terms", F.size("ancestor")).alias("from_above"))
    )
    is_inherited = F.when(F.col("applies").isNotNull(), F.col("own").isNull())
    return (
        join_summary(files_df, nearest_license_df, ["folder"], "left")
        .withColumn("applies", F.coalesce("own", "from_above"))
        .select("doc_id", "path", "applies.*", is_inherited.alias("inherited"))
    )
