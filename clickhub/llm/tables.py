"""What the operators share in handling a caller's table: row keys and stored steps."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    rand,
    struct,
    xxhash64,
)

from clickhub.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)

# Rows that have no id of their own get keys from here on.
_SURROGATE_KEY_BASE = 1 << 62
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store a step's result in the shared folder, and drop the files that it made on the way.

    The step's first argument must be a DataFrame.
    """

    @wraps(build)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, build.__name__.strip("_"))
        with scratch_scope(), _eager_shuffle_cleanup(rows.sparkSession):
            return write_and_reload(
                build(rows, *arguments, **options), f"{folder}/rows"
            )

    return run


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop each query's shuffle files when it ends, unless the session has its own rule.

    They would stay until the next garbage collection. The setting mustn't outlast the block, as it
    slows down callers who run one DataFrame twice.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def total(rows: DataFrame, amount: Column | str) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def hash_sample(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """At most ``limit`` distinct rows: those with the least values of a 64-bit hash column.

    The rows are thinned out first, or every task would send ``limit`` of its own to the last one.
    """
    share = 2 * limit / max(rows.count(), 1)
    thinned = rows.where(col(column) / 2.0**64 + 0.5 <= share)
    return thinned.distinct().orderBy(column).limit(limit)


def find_duplicates(rows: DataFrame, content: str) -> DataFrame:
    """Of stored rows with equal ``content``, all but the one with the least ``key`` and ``start``.

    The first ones are aggregated and stored, so that Spark can split the join on a hot content.
    """
    place = struct("key", "start")
    firsts = rows.groupBy(content).agg(
        F.min(place).alias("first"), count("*").alias("copies")
    )
    joined = rows.join(materialize(firsts.where("copies > 1").drop("copies")), content)
    return joined.where(place > col("first")).drop("first")


@dataclass(frozen=True)
class Renamed:
    """A caller's table with its main column as ``value`` and the others under neutral names.

    An operator can then use any name without clashing with the caller's.
    """

    rows: DataFrame
    names: dict[str, str]

    @classmethod
    def of(cls, table: DataFrame, value_column: str) -> "Renamed":
        # Batches of whole documents would otherwise take hundreds of megabytes outside the heap.
        settings = table.sparkSession.conf
        settings.set(_ARROW_BATCH_BYTES, settings.get(_ARROW_BATCH_BYTES, "4m"))
        neutral = [f"_c{place}" for place in range(len(table.columns))]
        neutral[table.columns.index(value_column)] = "value"
        return cls(table.toDF(*neutral), dict(zip(neutral, table.columns)))

    def name_of(self, column: str) -> str:
        """The neutral name of one of the caller's columns."""
        return list(self.names)[list(self.names.values()).index(column)]

    def restore(
        self, rows: DataFrame, value: Column | None = None, /, **added: Column
    ) -> DataFrame:
        """The caller's columns followed by the ``added`` ones, which replace their namesakes."""
        own = [
            (value if neutral == "value" and value is not None else col(neutral)).alias(
                name
            )
            for neutral, name in self.names.items()
            if name.lower() not in added
        ]
        return rows.select(
            *own, *(column.alias(name) for name, column in added.items())
        )


class Keyed(Renamed):
    """A renamed table that also has its ``id`` and a ``key``, which is unique and orders the rows.

    The key is the id wherever that is unique. Of rows that share an id, the one with the least
    value keeps it. The others, and rows without an id, count as rows of their own that come after
    all the rest.
    """

    @classmethod
    def by(cls, table: DataFrame, id_column: str, value_column: str) -> "Keyed":
        renamed = Renamed.of(table, value_column)
        rows = renamed.rows.withColumn(
            "id", col(renamed.name_of(id_column)).cast("long")
        )
        return cls(_with_keys(rows), renamed.names)

    def with_findings(self, findings: DataFrame) -> DataFrame:
        """All rows, joined to a stored table that has at most one small row for each key."""
        return self.rows.join(findings.hint("shuffle_hash"), "key", "left")


def _with_keys(rows: DataFrame) -> DataFrame:
    ids = rows.groupBy("id").count()
    unclear = ids.where((col("count") > 1) | col("id").isNull()).select("id")
    if not unclear.count():
        return rows.withColumn("key", col("id"))
    unclear = materialize(unclear.toDF("unclear_id"))
    listed = col("id").eqNullSafe(col("unclear_id"))
    other_columns = xxhash64(struct(*rows.drop("value").columns).cast("string"))
    # The random number only spreads identical rows over the sort's ranges.
    order = [col("id").asc_nulls_last(), "value", other_columns, rand(0)]
    spare = materialize(rows.join(unclear, listed, "left_semi")).orderBy(*order)
    spare = materialize(
        spare.withColumn("key", monotonically_increasing_id() + _SURROGATE_KEY_BASE)
    )
    firsts = spare.groupBy(col("id").alias("own_key")).agg(F.min("key").alias("key"))
    spare = spare.join(firsts, "key", "left").withColumn(
        "key", coalesce("own_key", "key")
    )
    clear = rows.join(unclear, listed, "left_anti").withColumn("key", col("id"))
    return clear.unionByName(spare.drop("own_key"))
