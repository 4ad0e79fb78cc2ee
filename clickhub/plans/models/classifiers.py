"""Classifiers for bot detection and visit conversion prediction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    lit,
    log1p,
    pmod,
    right,
    when,
)

from clickhub.functions.agents import device_class
from clickhub.functions.pages import (
    CART_PAGE,
    is_asset,
    is_item,
    extract_page,
    extract_section,
    traffic_source,
)
from clickhub.functions.text import has_value
from clickhub.functions.times import DAY, HOUR, iso_text, period, to_epoch_seconds
from clickhub.operators.timeline import earlier
from clickhub.operators.visits import Measure, converted, aggregate_visits, first_view
from clickhub.operators.weblog import (
    add_timestamp,
    drop_malformed_lines,
    classify_lines,
)
from clickhub.plans.models.training import TRAINING_END, add_predicted_probability
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.inputs import read_table

# Cookie GUIDs are random, so splitting on the last character gives an unbiased 25% test set.
TEST_GUID_ENDINGS = ("0", "1", "2", "3")


def build_behaviour_features(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build features for each visitor with a page view, using all their well-formed requests.

    Bots often spoof a browser user agent, but they rarely load assets, send referers or sign in.
    """

    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("double"))

    page = extract_page("request")
    return (
        add_timestamp(drop_malformed_lines(classify_lines(lines, excluded)))
        .groupBy("guid")
        .agg(
            bool_or((col("outcome") == "clean") & col("ts").isNotNull()).alias(
                "has_view"
            ),
            log1p(count("*")).alias("requests"),
            fraction_where(is_asset(page)).alias("assets"),
            fraction_where(is_item(page)).alias("items"),
            fraction_where(~col("valid")).alias("errors"),
            fraction_where(col("outcome") == "excluded").alias("excluded"),
            fraction_where(col("status_code") == 304).alias("cached"),
            fraction_where(col("http_referer") == '"-"').alias("without_referer"),
            fraction_where(has_value(col("remote_user"))).alias("signed_in"),
            device_class(F.max("user_agent")).alias("device"),
        )
        .where(col("has_view"))
        .drop("has_view")
    )


def score_robots(visitor_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled training split and predict each visitor's probability of being a bot."""
    split_name = (
        when(col("is_robot").isNull(), "unlabelled")
        .when(right("guid", lit(1)).isin(*TEST_GUID_ENDINGS), "test")
        .otherwise("train")
    )
    examples = visitor_features.join(labels, "guid", "left").withColumn(
        "split_name", split_name
    )
    feature_columns = visitor_features.drop("guid").columns
    scored = add_predicted_probability(
        examples, feature_columns, "is_robot", col("split_name") == "train"
    )
    return scored.select("guid", "split_name", "is_robot", "score")


def robot_visitor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on manually labelled visitors and score every visitor."""
    lines = read_table(spark, data_dir, "access_log")
    visitor_features = build_behaviour_features(
        lines, read_table(spark, data_dir, "excluded_pages")
    )
    return score_robots(visitor_features, read_table(spark, data_dir, "visitor_labels"))


def score_conversions(
    requests: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict each visit's conversion probability from its first page view and visitor history."""
    landing_view = first_view("request", "http_referer", "user_agent", "remote_user")
    used_cart = Measure("used_cart", F.max, extract_page("request") == CART_PAGE)
    visits = aggregate_visits(requests, [landing_view, converted(), used_cart])

    start_ts = col("first_ts")
    visitor_window = Window.partitionBy("guid").orderBy(start_ts)
    history_window = earlier(visitor_window)
    features = {
        "section": extract_section(extract_page("first_view.request")),
        "source": traffic_source(col("first_view.http_referer")),
        "device": device_class(col("first_view.user_agent")),
        "signed_in": has_value(col("first_view.remote_user")),
        "part_of_day": period(pmod(start_ts, DAY), 6 * HOUR).cast("string"),
        "past_visits": log1p(count("*").over(history_window)),
        "past_orders": log1p(count_if("converted").over(history_window)),
        "past_carts": log1p(count_if("used_cart").over(history_window)),
        "left_cart": lag(col("used_cart") & ~col("converted"), 1, False).over(
            visitor_window
        ),
    }
    is_training = start_ts < to_epoch_seconds(training_end)
    examples = visits.select(
        "guid",
        iso_text(start_ts).alias("intime"),
        when(is_training, "train").otherwise("test").alias("split_name"),
        "converted",
        *[value.alias(name) for name, value in features.items()],
    )
    scored = add_predicted_probability(
        examples, list(features), "converted", col("split_name") == "train"
    )
    return scored.drop(*features)


def visit_conversion_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict at each visit's first page view whether it will result in an order."""
    return score_conversions(read_timed_requests(spark, data_dir), training_end)
