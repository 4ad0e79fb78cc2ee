"""Conversion funnel and cart abandonment reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    desc,
    struct,
    when,
)

from clickhub.functions import pages
from clickhub.functions.times import DAY, to_utc_date, iso_text, period
from clickhub.operators.frames import union_by_name
from clickhub.operators.sessions import STANDARD_RULE, VISIT_KEYS
from clickhub.operators.timeline import Timeline, earlier, last_non_null
from clickhub.operators.visits import (
    Measure,
    aggregate_visits,
    assign_visit_starts,
    aggregate_partial_visits,
)
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize


def compute_funnel_stage_times(
    requests: DataFrame, stages: Mapping[str, Column]
) -> DataFrame:
    """Return one row per visit, with a column per stage holding the ``ts`` it was reached, or null.

    A request reaches a stage if it meets that stage's condition and an earlier request in the same
    visit reached the previous stage. Other requests may occur in between. Visits and their first
    stage are computed by aggregation, so only the few requests for later stages need sorting.
    """
    first_stage, *later_stages = stages
    flags = [condition.alias(name) for name, condition in stages.items()]
    views = materialize(requests.select("guid", "ts", "seq", *flags))
    sort_key = struct("ts", "seq")
    funnel_entry = Measure("entered", F.min, when(col(first_stage), sort_key))
    partial_visits = materialize(
        assign_visit_starts(aggregate_partial_visits(views, [funnel_entry])).select(
            *VISIT_KEYS,
            _time_bucket("first_ts"),
            F.min("entered").over(Window.partitionBy(*VISIT_KEYS)).alias("entered"),
        )
    )
    later_views = views.where(array_contains(array(*later_stages), True)).select(
        "*", _time_bucket("ts")
    )
    later_views = later_views.join(partial_visits, ["guid", "stretch"]).where(
        sort_key > col("entered")
    )
    steps = Timeline.of(
        later_views.select(*VISIT_KEYS, "ts", "seq", *later_stages),
        VISIT_KEYS,
        ["ts", "seq"],
    )
    for previous_stage, stage in zip(later_stages, later_stages[1:]):
        steps = steps.scan(
            ready=last_non_null(when(col(previous_stage), True), earlier)
        )
        steps = steps.with_columns(**{stage: col(stage) & col("ready")})
    stage_times = [
        F.min(when(col(stage), col("ts"))).alias(stage) for stage in later_stages
    ]
    return (
        union_by_name(partial_visits, steps.rows)
        .groupBy(*VISIT_KEYS)
        .agg(F.min("entered.ts").alias(first_stage), *stage_times)
    )


def _time_bucket(ts_col: str) -> Column:
    return period(col(ts_col), STANDARD_RULE.timeout_seconds).alias("stretch")


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits reaching each funnel stage: item, cart, checkout and order confirmation."""
    page = pages.extract_page("request")
    stages = {
        "item": page.startswith(pages.ITEM_PREFIX),
        "cart": page == pages.CART_PAGE,
        "checkout": page == pages.CHECKOUT_PAGE,
        "done": page == pages.CONFIRMATION_PAGE,
    }
    visits = compute_funnel_stage_times(read_timed_requests(spark, data_dir), stages)
    return visits.groupBy(to_utc_date(col("visit_start")).alias("log_day")).agg(
        count("*").alias("visits"),
        *[count(stage).alias(f"reached_{stage}") for stage in stages],
        avg(col("done") - col("item")).alias("mean_seconds_to_done"),
    )


def find_abandoned_carts(requests: DataFrame, recovery_days: int = 7) -> DataFrame:
    """Return visits with no order after the last cart view.

    ``recovered_at`` is the start of the visitor's next visit with an order, if that falls within
    ``recovery_days`` of the cart view.
    """
    page = pages.extract_page("request")

    def last_view_measure(name: str, condition: Column) -> Measure:
        return Measure(
            name, F.max, when(condition, struct("ts", "seq", page.alias("page")))
        )

    measures = [
        last_view_measure("cart", page == pages.CART_PAGE),
        last_view_measure("order", page == pages.CONFIRMATION_PAGE),
        last_view_measure("item", pages.is_item(page)),
    ]
    cart, order = col("cart"), col("order")
    later_visits_window = earlier(Window.partitionBy("guid").orderBy(desc("first_ts")))
    next_order = F.min(when(order.isNotNull(), col("first_ts"))).over(
        later_visits_window
    )
    is_recovered = col("next_order") - cart["ts"] <= recovery_days * DAY
    return (
        aggregate_visits(requests, measures)
        .withColumn("next_order", next_order)
        .where(cart.isNotNull() & (order.isNull() | (order < cart)))
        .select(
            "guid",
            iso_text(col("first_ts")).alias("intime"),
            iso_text(cart["ts"]).alias("cart_time"),
            col("item.page").alias("last_item"),
            iso_text(when(is_recovered, col("next_order"))).alias("recovered_at"),
        )
    )


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visits with an abandoned cart and whether the visitor returned to order within a week."""
    return find_abandoned_carts(read_timed_requests(spark, data_dir))
