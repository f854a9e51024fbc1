"""Test license matching against dense TF-IDF vectors, and license inheritance on a synthetic file tree."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from airtally.llm.licenses.matching import TemplateIndex, inverse_document_frequencies
from airtally.llm.licenses.scan import scan_licenses
from airtally.llm.licenses.templates import build_standard_templates
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text

TEMPLATES = build_standard_templates()


def get_longest_template(license_id):
    return max(
        (template for name, template in TEMPLATES if name == license_id), key=len
    )


def match_licenses(texts, threshold=0.8):
    index = TemplateIndex(TEMPLATES)
    column = pa.array(texts, pa.string())
    idf = inverse_document_frequencies(index.document_counts(column))
    return [
        tuple(match.values())
        for match in index.best_matches(column, idf, threshold).to_pylist()
    ]


def test_matches_every_template_in_embedded_comment():
    comments = (
        "\n".join(f" * {line}" for line in re.findall(r"(?:\S+ ?){1,7}", text))
        for _, text in TEMPLATES
    )
    texts = [
        f"{generate_text(1, 50)}\n/*\n{comment.upper()}\n */\n{generate_text(2, 50)}"
        for comment in comments
    ]
    assert match_licenses(texts) == [(license_id, 1.0) for license_id, _ in TEMPLATES]


def test_sparse_cosine_similarity_matches_dense():
    texts = [
        " ".join(template.split()[1:-1])
        for _, template in TEMPLATES
        if len(template.split()) > 5
    ]

    def count_terms(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(term for text in texts for term in count_terms(text))

    def to_unit_vector(text):
        idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = [to_unit_vector(template) for _, template in TEMPLATES]
    for vector, (_, similarity) in zip(
        map(to_unit_vector, texts), match_licenses(texts, threshold=0.3)
    ):
        cosines = (
            sum(weight * other.get(term, 0) for term, weight in vector.items())
            for other in vectors
        )
        assert similarity == pytest.approx(max(cosines))


def test_prefers_license_terms_to_all_rights_reserved_and_ignores_unrelated_text():
    header = f"Copyright 2020. All rights reserved. {generate_text(1, 9)} {get_longest_template('BSD-3-Clause')}"
    negatives = [
        "Licensed under the Frobnitz License",
        "the terms of the lease, or any part of this work",
        "",
        "one",
    ]
    assert [name for name, _ in match_licenses([header, *negatives])] == [
        "BSD-3-Clause",
        None,
        None,
        None,
        None,
    ]


def test_files_inherit_from_nearest_license_file(spark):
    mit = get_longest_template("MIT")
    apache = get_longest_template("Apache-2.0")
    files = {
        "app/LICENSE": (mit, "MIT", "app/LICENSE"),
        "app/a.py": ("code", "MIT", "app/LICENSE"),
        "/app//src/deep/b.py": (None, "MIT", "app/LICENSE"),
        "app/src/license.py": ("", "MIT", "app/LICENSE"),
        "app/src/c.py": (
            generate_text(1, 20_000) + " SPDX-License-Identifier: GPL-3.0",
            "GPL-3.0",
            "app/src/c.py",
        ),
        "app/lib/COPYING.txt": (apache, "Apache-2.0", "app/lib/COPYING.txt"),
        "app/lib/LICENSE-MIT": (mit, "MIT", "app/lib/LICENSE-MIT"),
        "app/lib/x/d.py": ("code", "Apache-2.0", "app/lib/COPYING.txt"),
        "app/vendor/licence.md": (
            "ask us first",
            "NOASSERTION",
            "app/vendor/licence.md",
        ),
        "app/vendor/e.py": ("code", "NOASSERTION", "app/vendor/licence.md"),
        "app2/f.py": ("code", None, None),
        "top.py": ("code", None, None),
        None: ("code", None, None),
    }
    rows = [
        (doc_id, text, path) for doc_id, (path, (text, *_)) in enumerate(files.items())
    ]
    edge_rows = [(*row, "app/a.py") for row in make_edge_case_rows(100)]
    actual = scan_licenses(make_corpus_df(spark, rows + edge_rows, "path")).collect()
    assert Counter((row.doc_id, row.path) for row in actual) == Counter(
        (row[0], row[2]) for row in rows + edge_rows
    )
    for row in actual:
        assert (row.license, row.stated_in) == files[row.path][1:]
        assert row.inherited == (row.license and row.stated_in != row.path)


def test_custom_template_with_root_license_file(spark):
    files_df = make_corpus_df(
        spark, [(1, "Do as you please.", "LICENSE"), (2, "code", "a/b.py")], "path"
    )
    actual = scan_licenses(
        files_df, templates=[("Custom", "do as you please")]
    ).collect()
    assert [row.license for row in actual] == ["Custom", "Custom"]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [], "path")).collect() == []
