"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. Each output is checkpointed to the cluster's shared storage
and reloaded, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickhub.llm.decontamination import drop_contaminated
from clickhub.llm.jaccard_join import drop_near_duplicates
from clickhub.llm.line_dedup import drop_repeated_lines
from clickhub.llm.mixing import expand_copies, mix_sources
from clickhub.llm.queries import SOURCE_WEIGHTS, read_corpus_table, toxicity_model
from clickhub.llm.toxicity import drop_toxic
from clickhub.sources.filesystem import TemporaryFolder
from clickhub.sources.scratch import scratch_scope, get_scratch_root, write_and_reload


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the input documents and drop those it flags."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and line sequences, dropping documents that become empty."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights."""
    return expand_copies(mix_sources(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("decontamination", decontaminate),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, get_scratch_root(spark), f"corpus-{name}")
        with scratch_scope():
            docs = write_and_reload(
                stage(spark, docs, sf_dir), f"{stage_dir.path}/documents"
            )
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs
