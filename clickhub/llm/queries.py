"""Queries that run each corpus operator on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from clickhub.llm.decontamination import find_leaks
from clickhub.llm.html_extraction import extract_main_text, train_extractor
from clickhub.llm.jaccard_join import jaccard_components
from clickhub.llm.line_dedup import remove_repeated_lines
from clickhub.llm.mixing import cyclic_weights, mix_sources
from clickhub.llm.paragraph_dedup import remove_repeated_paragraphs
from clickhub.llm.secret_scan import PATTERNS, scan_secrets, train_secret_tagger
from clickhub.llm.suffix_dedup import remove_repeated_substrings
from clickhub.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from clickhub.llm.vector_search import quantize, top_inner_products

# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (five-word shingles, Jaccard similarity of at least 0.8)."""
    components = jaccard_components(read_corpus_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix the same size as the corpus."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences and long or frequent lines, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_paragraph_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and long passages, keeping the first occurrence."""
    cleaned = remove_repeated_paragraphs(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "n_removed", "n_removed_paragraphs", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = find_leaks(docs, benchmark)
    return leaks.select(
        "doc_id", "contaminated", size("leaks").alias("n_leaks"), "leaks"
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out labels."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and summarize the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return scan_secrets(docs, train_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors, col("vec_id") % 20 == 0, k=20)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), train_extractor()
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
