"""Approximate metrics from mergeable sketches, for when exact results need too large a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from clickhub.functions.pages import extract_page, extract_section
from clickhub.functions.times import to_utc_date
from clickhub.operators.sessions import add_dwell, build_visitor_timeline
from clickhub.plans.weblog.requests import (
    read_well_formed_requests,
    read_timed_requests,
)
from clickhub.sources.scratch import materialize, resolve_tables_dir, write_and_reload

# 2^14 registers take at most 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14
DWELL_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def build_daily_sketches(requests: DataFrame) -> DataFrame:
    """Build daily page view counts and HyperLogLog sketches of visitors and IP addresses."""

    def build_hll_sketch(column: str):
        # Hash first: sketches ignore empty strings, which must count as a distinct value here.
        return hll_sketch_agg(xxhash64(column), SKETCH_BITS)

    return requests.groupBy(to_utc_date(col("ts")).alias("log_day")).agg(
        count("*").alias("pageviews"),
        build_hll_sketch("guid").alias("visitors"),
        build_hll_sketch("remote_addr").alias("addresses"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct counts per day, week (from Monday) and overall."""
    day = col("log_day")
    period_by_grain = map_from_arrays(
        lit(["day", "week", "all"]),
        array(day.cast("string"), trunc(day, "week").cast("string"), lit("all")),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("visitors", "addresses")
    ]
    return (
        sketches.select("*", explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(F.sum("pageviews").alias("pageviews"), *estimates)
    )


def approx_unique_visitors(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate unique visitors and IPs per day, week and overall."""
    path = f"{resolve_tables_dir(spark, tables_dir)}/daily"
    return estimate_distinct_counts(
        write_and_reload(
            build_daily_sketches(read_timed_requests(spark, data_dir)), path
        )
    )


def estimate_dwell_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate dwell time quantiles per section, with a rank error of at most 0.01%.

    Exits are excluded because their dwell time cannot be measured.
    """
    views = requests.select(
        "guid", "ts", "seq", extract_section(extract_page("request")).alias("section")
    )
    quantiles = percentile_approx(
        "page_staylong", list(DWELL_QUANTILES.values()), 10_000
    )
    return (
        add_dwell(build_visitor_timeline(views))
        .rows.where(~col("is_exit"))
        .groupBy("section")
        .agg(
            count("*").alias("pageviews"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ],
            F.max("page_staylong").alias("max_ms"),
        )
    )


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 dwell times per site section."""
    return estimate_dwell_quantiles(read_timed_requests(spark, data_dir))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Find values of the given string columns with a frequency of at least ``1 / inverse_support``.

    The first pass finds candidates using a fixed number of counters per column, with no false
    negatives (Misra and Gries, 1982). The second pass counts them, so ``estimate`` is exact.
    """
    candidates = df.freqItems(list(columns), support=1 / (inverse_support + 1)).first()
    candidate_cols = [
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in zip(columns, candidates)
    ]
    counts = materialize(
        df.select(*candidate_cols)
        .unpivot([], list(columns), "dimension", "hitter")
        .groupBy("dimension", "hitter")
        .agg(count("*").alias("estimate"))
    )
    totals = counts.groupBy("dimension").agg(F.sum("estimate").alias("total"))
    is_heavy_hitter = col("hitter").isNotNull() & (
        col("estimate") * inverse_support >= col("total")
    )
    return counts.join(totals, "dimension").where(is_heavy_hitter)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors, IP addresses and requests that each make up at least 0.5% of the log."""
    requests = read_well_formed_requests(spark, data_dir)
    return find_heavy_hitters(requests, ["guid", "remote_addr", "request"])
