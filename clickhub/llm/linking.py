"""Similarity self-join on shingle sets, using a signature scheme to generate candidate pairs.

Texts are partitioned into size-bounded *tiles* that co-locate likely matches. Each tile indexes the
signatures of its texts. A text probes its own tile, and is shuffled to another only if the tile
index shows that one of its probes will hit there. Candidate pairs exist only inside a task, where
they are verified against the actual shingles.

A huge cluster of near-duplicates would still send every member to every tile of the cluster. Texts
with hot (``crowded``) fingerprints are therefore first linked within their own tiles. Afterwards a
text only searches components ranked higher than its own. Large components rank highest, so their
members have nothing left to probe. This pruning never misses a link between two components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    greatest,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from clickhub.llm.arrays import find_runs
from clickhub.llm.repeats import Postings, find_repeated_postings
from clickhub.llm.tables import stored, total
from clickhub.llm.tile_join import (
    LINK_SCHEMA,
    NODE_BITS,
    PostingLists,
    SimilarityScheme,
    join_tile,
)
from clickhub.llm.words import Words, chunk_slices
from clickhub.operators.frames import union_by_name
from clickhub.operators.graph import connected_components
from clickhub.sources.scratch import materialize

TILE_BYTES = 1 << 18

# Minimum weight of a text, which bounds the number of texts per tile.
_MIN_TEXT_BYTES = 256


def similarity_threshold(value: float) -> Fraction:
    """Convert the threshold to a fraction so that pairs on the boundary are compared exactly."""
    if not 0 < value <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    return Fraction(value).limit_denominator(10_000)


def text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def seeds() -> Column:
    """Aggregate a text's repeated fingerprints to a ``rare`` one and ``low`` and ``high`` hot ones.

    Seeds only control tile assignment and have no effect on the result.
    """
    rare = when(~col("crowded"), col("fingerprint"))
    hot = when(col("crowded"), col("fingerprint"))
    return struct(
        F.min(rare).alias("rare"),
        F.min(hot).alias("low"),
        # The complement keeps low and high distinct when a text has only one hot fingerprint.
        bitwise_not(F.max(hot)).alias("high"),
    ).alias("seeds")


def deduplicate_texts(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate ``digest``, ``text`` and :func:`seeds` to one materialized ``node`` per text."""
    texts = rows.groupBy("digest").agg(
        first("text").alias("text"), F.min("seeds").alias("seeds"), *aggregates
    )
    # Sort first so that a retried task assigns the same node ids.
    texts = texts.sortWithinPartitions("digest")
    weight = greatest(octet_length("text"), lit(_MIN_TEXT_BYTES))
    return materialize(
        texts.withColumns({"node": monotonically_increasing_id(), "weight": weight})
    )


def with_components(
    texts: DataFrame, scheme: SimilarityScheme, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Label each row of :func:`deduplicate_texts` with the lowest node id in its ``component``."""
    labelled = texts.join(_components(texts, scheme, tile_bytes), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


@stored
def _components(
    texts: DataFrame, scheme: SimilarityScheme, tile_bytes: int
) -> DataFrame:
    tiling = _Tiling.of(texts, tile_bytes)
    texts = texts.select("node", "text", "weight", "seeds")
    known = _link_crowds(texts, scheme, tiling)
    links = _links(_with_component_rank(texts, known), scheme, tiling, spanning=True)
    return connected_components(links.select("one", "other").union(known))


def find_similar_pairs(
    texts: DataFrame, scheme: SimilarityScheme, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return each pair once: ``one``, ``other``, and ``shared`` and ``combined`` shingle counts."""
    ranked = texts.withColumn("rank", col("node"))
    return _links(ranked, scheme, _Tiling.of(texts, tile_bytes), spanning=False)


@dataclass(frozen=True)
class _Tiling:
    tiles: int
    tile_bytes: int

    @classmethod
    def of(cls, texts: DataFrame, tile_bytes: int) -> "_Tiling":
        partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(2 * partitions, math.ceil(total(texts, "weight") / tile_bytes)),
            tile_bytes,
        )

    def crowded(
        self, rows: DataFrame, group_column: str, tile_fraction: float
    ) -> DataFrame:
        """Return groups larger than ``tile_fraction`` of a tile, with the ``shards`` each needs."""
        shards = ceil(F.sum("weight") / (tile_fraction * self.tile_bytes))
        return materialize(
            rows.groupBy(group_column).agg(shards.alias("shards")).where("shards > 1")
        )

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``tile`` by hashing its ``home`` key, salting skewed keys."""
        rows = rows.join(self.crowded(rows, "home", 1 / 2), "home", "left")
        shard = _shard_id("home", coalesce("seeds.rare", "node"))
        tile = pmod(xxhash64("home", shard), lit(self.tiles))
        return rows.select(tile.alias("tile"), "node", "rank", "weight", "text")


def _shard_id(group_column: str, shard_key: Column) -> Column:
    return pmod(xxhash64(shard_key, group_column), coalesce("shards", lit(1)))


def _with_home_keys(texts: DataFrame) -> DataFrame:
    """Add a ``home`` partition key that co-locates most of a cluster, leaving few tiles to probe.

    Texts in a cluster hold different subsets of its hot fingerprints, but the minimum fingerprint
    that co-occurs with a text's seed is usually the same for all of them.
    """
    texts = texts.withColumn("seed", coalesce("seeds.high", "seeds.rare", "node"))
    by_hot_seed = texts.where("seeds.low IS NOT NULL").groupBy("seed")
    clusters = materialize(by_hot_seed.agg(F.min("seeds.low").alias("crowd")))
    return texts.join(clusters, "seed", "left").withColumn(
        "home", coalesce("crowd", "seed")
    )


@stored
def _link_crowds(
    texts: DataFrame, scheme: SimilarityScheme, tiling: _Tiling
) -> DataFrame:
    """Find components from intra-tile links. Each text is placed twice to connect the tiles."""
    home_keys = explode(array_compact(array("seeds.low", "seeds.high"))).alias("home")
    rows = tiling.place(texts.select("*", col("node").alias("rank"), home_keys))
    rows = rows.withColumns({"hosted": lit(True), "probing": lit(True)})
    links = rows.groupBy("tile").applyInArrow(
        lambda tile: join_tile(tile, scheme, True), LINK_SCHEMA
    )
    return connected_components(materialize(links.select("one", "other")))


def _with_component_rank(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Add the ``rank`` of each text's known component, ordered by log2 size, then by node id."""
    size_bucket = shiftleft(ceil(log2(count("*") + 1)), NODE_BITS)
    ranks = materialize(
        known.groupBy("component").agg((size_bucket + col("component")).alias("rank"))
    )
    node_ranks = known.join(ranks, "component").select("node", "rank").union(ranks)
    return texts.join(node_ranks, "node", "left").withColumn(
        "rank", coalesce("rank", "node")
    )


@stored
def _links(
    ranked: DataFrame, scheme: SimilarityScheme, tiling: _Tiling, spanning: bool
) -> DataFrame:
    """Join each tile with its own texts and remote probes, replicating hot tiles across shards."""
    hosts = tiling.place(_with_home_keys(ranked))
    hosts = materialize(hosts.repartition("tile").sortWithinPartitions("tile"))
    routes = _visits(hosts, scheme, tiling)
    remote_probes = hosts.select("node", "rank", "text").join(routes, "node")
    hot_tiles = tiling.crowded(routes, "tile", 1)
    all_shards = explode(sequence(lit(0), coalesce("shards", lit(1)) - 1))
    hosts = hosts.join(hot_tiles, "tile", "left").withColumn("shard", all_shards)
    probe_shard = _shard_id("tile", col("node"))
    remote_probes = remote_probes.join(hot_tiles, "tile", "left").withColumn(
        "shard", probe_shard
    )
    rows = union_by_name(
        hosts.withColumns({"hosted": lit(True), "probing": col("shard") == 0}),
        remote_probes.withColumns({"hosted": lit(False), "probing": lit(True)}),
    )
    tiles = rows.groupBy("tile", "shard")
    return tiles.applyInArrow(
        lambda tile: join_tile(tile, scheme, spanning), LINK_SCHEMA
    )


@stored
def _visits(hosts: DataFrame, scheme: SimilarityScheme, tiling: _Tiling) -> DataFrame:
    """Return ``node``, ``weight`` and each remote ``tile`` where a probe hits a higher rank."""

    def plan_probes(tile: pa.Table, known: pa.Table) -> pa.Table:
        matches = [np.empty((5, 0), np.int64)]
        postings = PostingLists(
            *(known[name].to_numpy() for name in ("key", "length", "top_rank"))
        )
        for chunk in (tile[rows] for rows in chunk_slices(tile["text"]) if len(known)):
            meta = np.stack(
                [chunk[name].to_numpy() for name in ("node", "rank", "weight", "tile")]
            )
            rows, slots = postings.hits(
                scheme.sign(Words.between_spaces(chunk["text"])), meta[1]
            )
            matches.append(np.vstack([meta[:, rows], postings.keys[slots]]))
        probes = pa.table(
            list(np.hstack(matches)), ["node", "rank", "weight", "origin", "key"]
        )
        by_key = probes.group_by(["origin", "key"], use_threads=False)
        return by_key.aggregate(
            [("node", "list"), ("rank", "list"), ("weight", "list")]
        )

    index = _index_of_tiles(hosts, scheme, tiling)
    key_prefix = shiftright("key", 1).alias("twins")
    key_stats = index.groupBy(key_prefix, "key").agg(
        count("*").alias("length"), F.max("top_rank").alias("top_rank")
    )
    known = index.select(key_prefix, "tile").join(materialize(key_stats), "twins")
    tiles = hosts.groupBy("tile").cogroup(
        known.repartition("tile").distinct().groupBy("tile")
    )
    # Batch lookups by tile and key so that the join doesn't produce a row per probe.
    list_cols = ["node_list", "rank_list", "weight_list"]
    schema = ", ".join(
        ["origin long, key long", *(f"{name} array<long>" for name in list_cols)]
    )
    hits = (
        tiles.applyInArrow(plan_probes, schema)
        .join(index, "key")
        .where("tile != origin")
    )
    outranked = F.filter(
        arrays_zip(*list_cols), lambda text: text["rank_list"] < col("top_rank")
    )
    texts = array_distinct(flatten(collect_list(outranked))).alias("texts")
    routes = hits.groupBy("origin", "tile").agg(texts)
    return routes.select("tile", inline("texts").alias("node", "rank", "weight")).drop(
        "rank"
    )


@stored
def _index_of_tiles(
    hosts: DataFrame, scheme: SimilarityScheme, tiling: _Tiling
) -> DataFrame:
    """Build an inverted index from each ``key`` other tiles may probe to ``tile``, ``top_rank``."""

    def emit_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        for start, length in zip(*find_runs(batch["tile"].to_numpy())):
            tile = batch.slice(start, length)
            for chunk in (
                tile[rows] for rows in chunk_slices(tile["text"], 4 * TILE_BYTES)
            ):
                rows, keys = scheme.sign(Words.between_spaces(chunk["text"])).postings()
                postings, _ = PostingLists.index(rows, keys, chunk["rank"].to_numpy())
                keys = postings.keys.to_numpy()
                payload = [keys & 1, keys, chunk["tile"][0].as_py(), postings.top_ranks]
                yield Postings(keys.view(np.uint64), payload)

    n_expected = tiling.tiles * tiling.tile_bytes // 4
    index = find_repeated_postings(
        hosts, emit_postings, ["odd", "key", "tile", "top_rank"], n_expected
    )
    return index.where("crowded OR first_odd = 0").select("key", "tile", "top_rank")
