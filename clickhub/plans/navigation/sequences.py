"""Sequential pattern mining over the site sections in each visit, allowing gaps."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    size,
    sort_array,
    struct,
)

from clickhub.functions.pages import extract_section
from clickhub.operators.frames import join_aggregate
from clickhub.operators.navigation import (
    sessionize_page_views,
    drop_consecutive_duplicates,
)
from clickhub.operators.sessions import VISIT_KEYS
from clickhub.operators.visits import aggregate_visits
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize

# _prune_redundant_steps is lossless only for patterns up to this length.
MAX_PATTERN_LENGTH = 4


def mine_section_sequences(
    requests: DataFrame, support_denominator: int = 100
) -> DataFrame:
    """Find patterns of two to four sections with a support of at least ``1 / support_denominator``."""
    total_visits = aggregate_visits(requests).count()
    min_visits = max(1, -(-total_visits // support_denominator))

    sections = sessionize_page_views(requests).with_columns(
        section=extract_section("page")
    )
    steps = drop_consecutive_duplicates(sections, "section").rows.select(
        *VISIT_KEYS, "visit_step", "section"
    )
    steps = _filter_frequent_sections(materialize(steps), min_visits)
    sorted_steps = sort_array(
        collect_list(struct("visit_step", array("section").alias("set")))
    )
    by_visit = _prune_redundant_steps(steps).groupBy(*VISIT_KEYS)
    sequences = materialize(
        by_visit.agg(sorted_steps["set"].alias("sequence")).select("sequence")
    )

    # minSupport is a fraction of PrefixSpan's input. Subtract half a visit to absorb floating-point error.
    min_support = min(1.0, (min_visits - 0.5) / max(sequences.count(), 1))
    prefix_span = PrefixSpan(
        minSupport=min_support, maxPatternLength=MAX_PATTERN_LENGTH
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences).where(
        size("sequence") > 1
    )
    return patterns.select(
        array_join(flatten("sequence"), " ").alias("pattern"),
        size("sequence").alias("pattern_length"),
        col("freq").alias("visits"),
        (col("freq") / total_visits).alias("support"),
    )


def _filter_frequent_sections(steps: DataFrame, min_visits: int) -> DataFrame:
    """Drop steps whose section occurs in too few visits to be part of a frequent pattern."""
    visit_counts = steps.groupBy("section").agg(
        count_distinct(*VISIT_KEYS).alias("visits")
    )
    frequent_sections = visit_counts.where(col("visits") >= min_visits).select(
        "section"
    )
    return steps.join(materialize(frequent_sections), "section", "left_semi")


def _prune_redundant_steps(steps: DataFrame) -> DataFrame:
    """Prune each visit's steps while preserving all of its patterns of up to four sections.

    A visit contains ``a b c d`` if the first ``b`` after its first ``a`` precedes the last ``c``
    before its last ``d``. Treat each section's first and last step as boundaries: between two
    adjacent boundaries, only a section's first and last step can affect a match. With ``s``
    sections, at most about ``4 * s * s`` steps remain, regardless of visit length.
    """
    step = col("visit_step")
    endpoints = array_distinct(array(F.min(step), F.max(step))).alias("ends")
    boundaries = (
        steps.groupBy(*VISIT_KEYS, "section")
        .agg(endpoints)
        .groupBy(*VISIT_KEYS)
        .agg(flatten(collect_list("ends")).alias("landmarks"))
    )
    segment_index = size(F.filter("landmarks", lambda boundary: boundary < step))
    is_boundary = array_contains("landmarks", step)
    return (
        join_aggregate(steps, boundaries, VISIT_KEYS)
        .groupBy(
            *VISIT_KEYS,
            "section",
            segment_index.alias("stretch"),
            is_boundary.alias("is_landmark")
        )
        .agg(endpoints)
        .select(*VISIT_KEYS, "section", explode("ends").alias("visit_step"))
    )


def frequent_section_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequential patterns of two to four sections that occur in at least 1% of visits."""
    return mine_section_sequences(read_timed_requests(spark, data_dir))
