"""Tests for the corpus pipeline. The abusive text is synthetic test data."""

import random

import corpus_pipeline
from clickhub.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    tables = {
        "documents": spark.createDataFrame(doc_rows, DOCUMENTS_SCHEMA),
        "benchmark": spark.createDataFrame(benchmark_rows, "item_id long, text string"),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(0)
    item = f"{generate_text(rng, 20)}? {generate_text(rng, 5)}"
    lines = "\n".join(generate_text(rng, 9) for _ in range(3))
    clean_texts = {doc_id: generate_text(rng, 100) for doc_id in range(60)}
    clean_texts |= {
        60: lines,
        61: None,
        62: "",
        63: generate_text(rng, 30_000),
        None: generate_text(rng, 50),
    }
    dirty_texts = {
        100: f"{generate_text(rng, 50)} you pathetic, worthless idiot",
        101: lines,
        102: f"own line\n{lines}",
        103: apply_random_edits(rng, clean_texts[0], 1),
        104: f"{generate_text(rng, 80)} {item} {generate_text(rng, 80)}",
    }
    rows = [
        (
            doc_id,
            text,
            None,
            rng.choice(["web", "books", None]),
            text and len(text) or None,
        )
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_input_tables(spark, tmp_path, [*rows, rows[1]], [(0, item)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = corpora.with_conflicting_columns(
        docs, "score", "n_lines", "is_first", "contaminated"
    )
    expected_dtypes = docs.dtypes
    expected_ids = values(docs, "doc_id")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[100], [1, 101], [103], [104]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        assert docs.dtypes == expected_dtypes and values(docs, "doc_id") == expected_ids
    assert values(docs.where("doc_id = 102"), "text", "n_chars", "score") == [
        ("own line", 8, "mine")
    ]

    mixed_rows = values(
        corpus_pipeline.mix(spark, docs, data_dir), "doc_id", "copy", "copies"
    )
    assert len(set(mixed_rows)) == len(mixed_rows) > 0 and all(
        1 <= copy <= copies <= 3 for _, copy, copies in mixed_rows
    )


def test_full_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
