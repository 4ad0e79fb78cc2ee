"""Next-page prediction for prefetching, and item recommendations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from clickhub.functions.pages import is_item, extract_page, extract_section
from clickhub.functions.times import to_epoch_seconds
from clickhub.operators.frames import (
    join_aggregate,
    repartition_by_row_count,
    union_by_name,
    top_n_overall,
    top_n_per_group,
)
from clickhub.operators.navigation import build_page_transitions
from clickhub.plans.models.training import TRAINING_END
from clickhub.plans.navigation.routes import rank_co_viewed_items
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.session import TASK_ROWS
from clickhub.sources.ordered import add_global_row_number
from clickhub.sources.scratch import materialize

# Default number of neighbours per item in the nearest-neighbour model.
NUM_NEIGHBOURS = 30


def predict_next_pages(
    requests: DataFrame, training_end: datetime = TRAINING_END, top_n: int = 3
) -> DataFrame:
    """Predict the target page of each transition in visits starting after the training period.

    Uses a first-order Markov model with backoff: the page's most frequent successors rank first,
    followed by section-level and then site-level fallbacks.
    """
    transitions = materialize(
        build_page_transitions(requests).where(col("to_page").isNotNull()).drop("guid")
    )
    is_training = col("visit_start") < to_epoch_seconds(training_end)
    train_counts = materialize(
        transitions.where(is_training).groupBy("from_page", "to_page").count()
    )
    test_transitions = transitions.where(~is_training)

    section = extract_section("from_page").alias("section")
    total = F.sum("count").alias("count")
    count_order = [desc("count"), "to_page"]
    section_targets = train_counts.groupBy(section, "to_page").agg(total)
    section_targets = top_n_per_group(section_targets, ["section"], count_order, top_n)
    site_targets = top_n_overall(
        train_counts.groupBy("to_page").agg(total), count_order, top_n
    )
    site_fallbacks = site_targets.select(
        collect_list(struct("to_page", "place"))
    ).scalar()

    # Fallback weights sum to less than one observed transition, so they only break ties and fill gaps.
    pages = test_transitions.select("from_page", section).distinct()
    rank = col("place")
    candidates = union_by_name(
        train_counts,
        join_aggregate(pages, section_targets, ["section"]).withColumn(
            "count", 0.9 / rank
        ),
        pages.select("*", inline(site_fallbacks)).withColumn("count", 0.01 / rank),
    )
    scores = candidates.groupBy("from_page", "to_page").agg(total)
    ranks = list(range(1, top_n + 1))
    predictions = (
        top_n_per_group(scores, ["from_page"], count_order, top_n)
        .groupBy("from_page")
        .pivot("place", ranks)
        .agg(F.max("to_page"))
    )
    return join_aggregate(test_transitions, predictions, ["from_page"], "left").select(
        "seq",
        "from_page",
        col("to_page").alias("next_page"),
        *[col(str(rank)).alias(f"guess_{rank}") for rank in ranks],
    )


def next_page_prediction(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return the top three predictions and the actual next page for each test-period transition."""
    return predict_next_pages(read_timed_requests(spark, data_dir), training_end)


def recommend_items(
    requests: DataFrame, top_n: int = 10, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Recommend unseen items to visitors with item views, using item-based nearest neighbours.

    A candidate's score is the sum of its co-view probabilities with the visitor's viewed items.
    Each viewed item contributes up to ``neighbours`` candidates. The most popular unseen items get
    a small bonus and backfill the list when there are too few neighbours.

    Candidates are scored in fixed-size tasks. To handle skew, a visitor with too many candidates
    for one task is sharded by item, and only the top candidates of each shard are merged.
    """
    item_views = requests.select("guid", extract_page("request").alias("item")).where(
        is_item(col("item"))
    )
    seen = materialize(item_views.distinct())
    visitors = materialize(seen.groupBy("guid").agg(count("*").alias("seen_items")))
    seen = materialize(seen.join(visitors, "guid"))
    item_neighbours = materialize(rank_co_viewed_items(requests, neighbours))
    # Smooth with a pseudocount of ten visits so that rarely viewed items aren't overweighted.
    co_view_probability = (col("visits") / (col("item_visits") + 10)).alias("chance")
    similar_items = seen.join(item_neighbours, "item")
    candidates = union_by_name(
        similar_items.select(
            "guid", "seen_items", col("other_item").alias("item"), co_view_probability
        ),
        _get_popular_candidates(seen, visitors, top_n),
        seen.withColumn("seen", lit(True)),
    )

    candidates_per_item = (
        (item_neighbours.agg(F.max("place")).first()[0] or 0) + 2 * top_n + 1
    )
    num_shards = ceil(
        2
        * candidates_per_item
        * col("seen_items")
        / TASK_ROWS.read(requests.sparkSession)
    )
    candidates = candidates.withColumn("shard", pmod(xxhash64("item"), num_shards))
    score = zeroifnull(F.sum("chance")) + zeroifnull(F.max("bonus"))
    scores = (
        repartition_by_row_count(
            candidates, ["guid", "shard"], seen.count() * candidates_per_item
        )
        .groupBy("guid", "shard", "item")
        .agg(F.round(score, 12).alias("score"), count("seen").alias("seen"))
        .where(col("seen") == 0)
    )
    score_order = [desc("score"), "item"]
    top_per_shard = top_n_per_group(scores, ["guid", "shard"], score_order, top_n)
    top_per_shard = repartition_by_row_count(
        top_per_shard, ["guid"], visitors.count() * top_n
    )
    recommendations = top_n_per_group(top_per_shard, ["guid"], score_order, top_n)
    return recommendations.select("guid", "place", "item", "score")


def _get_popular_candidates(
    seen: DataFrame, visitors: DataFrame, top_n: int
) -> DataFrame:
    """Return a superset of each visitor's ``top_n`` most popular unseen items, with duplicates.

    Each of those items ranks in the first ``top_n``, or at most ``top_n`` ranks below a seen item.
    For a visitor who has seen ``n`` items, none of them ranks beyond ``n + top_n``.
    """
    popularity = seen.groupBy("item").count()
    ranks = add_global_row_number(popularity, [desc("count"), "item"], "rank").drop(
        "count"
    )
    within_rank_limit = col("rank") <= col("seen_items") + top_n
    return (
        union_by_name(
            seen.join(ranks, "item").where(within_rank_limit),
            visitors.withColumn("rank", lit(0)),
        )
        .withColumn("rank", explode(sequence(col("rank") + 1, col("rank") + top_n)))
        .where(within_rank_limit)
        .select("guid", "seen_items", "rank")
        .join(ranks, "rank")
        .select("guid", "seen_items", "item", (0.01 / col("rank")).alias("bonus"))
    )


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    training_end: datetime = TRAINING_END,
    neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Recommend ten unseen items per visitor, based on all item views in the training period."""
    requests = read_timed_requests(spark, data_dir)
    train_requests = requests.where(col("ts") < to_epoch_seconds(training_end))
    return recommend_items(train_requests, neighbours=neighbours)
