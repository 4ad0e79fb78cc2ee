"""Navigation graph metrics per page: PageRank, click depth and conversion probability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull

from clickhub.functions.pages import CONFIRMATION_PAGE, HOME_PAGE
from clickhub.operators.frames import join_aggregate, union_by_name
from clickhub.operators.graph import breadth_first_search, page_rank, propagate_values
from clickhub.operators.navigation import build_page_transitions
from clickhub.plans.weblog.requests import read_timed_requests
from clickhub.sources.scratch import materialize


class PageGraph:
    """Graph of pages weighted by transition count, materialized once. Assets are excluded."""

    def __init__(self, requests: DataFrame):
        counts = (
            build_page_transitions(requests).groupBy("from_page", "to_page").count()
        )
        transitions = materialize(counts.toDF("source", "target", "weight"))
        self._links = transitions.where(col("target").isNotNull())
        self._pages = transitions.groupBy(col("source").alias("node")).agg(
            F.sum("weight").alias("pageviews")
        )

    def importance(self, iterations: int = 20) -> DataFrame:
        """Compute PageRank for pages that have an edge to or from another page."""
        non_loop_edges = self._links.where(col("source") != col("target"))
        return page_rank(non_loop_edges, iterations).toDF(
            "page", "score", "in_pages", "out_pages"
        )

    def click_depths(self, home: str = HOME_PAGE) -> DataFrame:
        """Return each page's shortest distance from ``home`` and predecessor; null if unreachable."""
        reachable = breadth_first_search(
            self._pages.where(col("node") == home), self._links
        )
        depths = self._pages.select("node").join(reachable, "node", "left")
        return depths.toDF("page", "click_depth", "via_page")

    def chances_to_reach(
        self, goal: str = CONFIRMATION_PAGE, max_steps: int = 20
    ) -> DataFrame:
        """Return each page's probability of reaching ``goal``, given observed transition and exit rates."""
        is_goal = col("node") == goal
        initial_values = self._pages.where(is_goal).select(
            "node", lit(1.0).alias("value")
        )
        outgoing_edges = self._links.toDF("node", "source", "transitions").where(
            ~is_goal
        )
        # Propagate probabilities along reversed edges. A self-loop makes the goal an absorbing state.
        reversed_edges = union_by_name(
            join_aggregate(outgoing_edges, self._pages, ["node"]).select(
                "source",
                col("node").alias("target"),
                (col("transitions") / col("pageviews")).alias("weight"),
            ),
            initial_values.select("node", "node", "value").toDF(
                "source", "target", "weight"
            ),
        )
        page_values = self._pages.join(
            propagate_values(initial_values, reversed_edges, max_steps), "node", "left"
        )
        probability = least(zeroifnull("value"), lit(1.0)).alias("probability")
        return page_values.select(col("node").alias("page"), "pageviews", probability)


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the observed page transitions."""
    return PageGraph(read_timed_requests(spark, data_dir)).importance()


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of clicks from the home page to each page, over observed transitions."""
    return PageGraph(read_timed_requests(spark, data_dir)).click_depths()


def page_conversion_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of completing an order within twenty transitions of each page."""
    return PageGraph(read_timed_requests(spark, data_dir)).chances_to_reach()
