"""Small test corpora. All text defined here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ["ba", "ne", "ko", "ri", "tum", "sa", "lé", "do", "fi", "gar", "mu", "ve"]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "block size score words word row node key rank length start kept spans license label weight identity content"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, very long, unspaced and non-Latin text, a duplicate row, and duplicate and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        generate_text(901, 30_000),
        "x" * 5_000,
        "日本語のテキスト 🙂 İß é",
        "one",
    ]
    duplicate_row = (first_id + len(texts), generate_text(902, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(903, 40)),
        (None, generate_text(904, 40)),
        (None, None),
    ]


def make_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_col: str | None = None
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, an optional string ``extra_col`` and ``CONFLICTING_COLUMNS``."""
    schema = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **({extra_col: pa.string()} if extra_col else {}),
    }
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
