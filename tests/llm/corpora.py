"""Helpers for building small synthetic corpora and computing expected results."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n\n",
    "one",
    "ONE",
    "Ünï çödé 😀 漢字",
    "a\x00b",
    "x" * 300,
]


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 50_000) -> str:
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    syllables = ["ka", "lo", "mi", "nu", "pé", "ra", "sto", "ti", "vu", "zen"]
    return "".join(syllables[int(digit)] for digit in str(word_id))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` random word replacements or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(1, 3)
        ).split()
    return " ".join(words)


def documents(
    spark, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a three-partition documents DataFrame, with IDs from 0 unless ``ids`` is given."""
    table = pa.table(
        [list(range(len(texts))) if ids is None else ids, texts],
        schema=DOCUMENTS_SCHEMA,
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, all set to ``'mine'``."""
    names = [
        "key",
        "id",
        "value",
        "result",
        "_c0",
        "lines",
        "spans",
        "digest",
        "a.b",
        *extra_names,
    ]
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def values_sorted_by_id(
    df: DataFrame, *columns: str, id_column: str = "doc_id"
) -> list:
    """Collect values sorted by ID: scalars for one column, tuples for several."""
    table = df.select(id_column, *columns).toArrow().sort_by(id_column)
    column_values = [table[name].to_pylist() for name in columns]
    return column_values[0] if len(columns) == 1 else list(zip(*column_values))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def build_shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(words[start : start + size] for start in starts)


def find_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> set[tuple[int, int]]:
    return {
        (left_id, right_id)
        for right_id, right in enumerate(shingle_sets)
        for left_id, left in enumerate(shingle_sets[:right_id])
        if not right.isdisjoint(left)
        and 100 * len(right & left) >= threshold_pct * len(right | left)
    }


def label_connected_components(
    num_nodes: int, edges: set[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
