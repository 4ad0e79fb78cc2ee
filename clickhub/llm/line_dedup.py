"""Line-level deduplication, using winnowing (Schleimer et al., 2003) to find duplicate runs.

Only Spark's built-in functions are used. Each window of lines is fingerprinted by its minimum line
hash, so identical windows always share a fingerprint. Duplicate fingerprints are extended in both
directions to the windows that selected them, and all but the first occurrence of each window are
removed. Overlapping windows together cover a duplicate run of any length.

A line may be a whole paragraph or standalone boilerplate. Single lines and other runs shorter than
a window are therefore fingerprinted directly, and their duplicates are removed if long or frequent.

Occurrences are joined to one aggregated row per fingerprint or window, never self-joined. Even a
run shared by a third of all documents therefore causes no pairwise explosion and no large group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickhub.llm.tables import Keyed, Renamed, find_duplicates, stored
from clickhub.operators.frames import evaluate_once
from clickhub.sources.scratch import materialize

_WHITESPACE = " \t\r\f\x0b"
# Each Chinese or Japanese character counts as one word.
_CJK_CHARS = r"぀-ヿ㐀-鿿"
_WORD_PATTERN = rf"(?:[^\s{_CJK_CHARS}]++|[{_CJK_CHARS}])"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    long_words: int | None = 5,
    frequent_copies: int | None = 3,
) -> DataFrame:
    """Remove lines and runs of lines that duplicate an occurrence starting earlier in the corpus.

    A duplicate is removed if it has at least ``min_lines`` lines, ``long_words`` words in total, or
    ``frequent_copies`` occurrences in the corpus; ``None`` disables either of the last two rules.
    Duplicates that are both short and rare are kept, such as a coincidentally shared heading.

    Occurrences are ordered by document id, then by line number; runs are evaluated on the input
    and may overlap. Lines are split on ``\\n``, trimmed of surrounding whitespace and compared by
    a 64-bit hash. Blank lines neither count towards a run nor break it, and are removed if they
    fall inside a removed run.

    Returns every row with its text cleaned, and adds ``n_lines``, ``n_removed_lines`` and
    ``removed_lines`` (0-based), overwriting existing columns with these names. Null and empty texts
    are unchanged and have no lines. Rows with a null or duplicate id are ordered as described in
    :class:`~clickhub.llm.tables.Keyed`, so a duplicate row's lines are removed like any others.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    keyed = Keyed.by(docs, id_column, text_column)
    rows = keyed.with_findings(
        _repeated_lines(keyed.rows, min_lines, long_words, frequent_copies)
    )
    rows = evaluate_once(rows, "lines", split("value", "\n"))
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    removed_indices = coalesce("removed", array().cast("array<int>"))
    return keyed.restore(
        rows,
        when(col("removed").isNull(), col("value")).otherwise(cleaned),
        n_lines=when(col("value") != "", size("lines")).otherwise(0).cast("long"),
        n_removed_lines=size(removed_indices).cast("long"),
        removed_lines=removed_indices,
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options,
) -> DataFrame:
    """Apply :func:`remove_repeated_lines` without adding columns, and drop rows it leaves blank."""
    table = Renamed.of(docs, text_column)
    cleaned = remove_repeated_lines(
        table.rows, min_lines, table.name_of(id_column), "value", **options
    )
    cleaned = evaluate_once(cleaned, "cleaned", col("value"))
    emptied = (col("n_removed_lines") > 0) & (
        btrim("cleaned", lit(f"{_WHITESPACE}\n")) == ""
    )
    return table.restore(cleaned.where(~emptied), col("cleaned"))


@stored
def _repeated_lines(
    rows: DataFrame, window: int, long_words: int | None, frequent_copies: int | None
) -> DataFrame:
    """Return ``key`` and the ``removed`` line numbers for each document with lines to remove."""
    hashed = materialize(_hash_lines(rows, long_words or 1).where(size("hashes") > 0))
    dupes = _find_duplicate_windows(hashed, window)
    if window > 1:
        dupes = dupes.union(
            _find_duplicate_short_runs(hashed, window, long_words, frequent_copies)
        )
    lines = flatten(collect_list(sequence("start", "last")))
    return dupes.groupBy("key").agg(sort_array(array_distinct(lines)).alias("removed"))


def _hash_lines(rows: DataFrame, max_words: int) -> DataFrame:
    """Return each ``key`` with the ``numbers``, ``hashes`` and ``words`` of its non-blank lines.

    Word counts are capped at ``max_words``.
    """

    def build_line_struct(line: Column, index: Column) -> Column:
        prefix = regexp_extract(line, rf"\A(?:{_WORD_PATTERN}\s*+){{1,{max_words}}}", 0)
        n_words = regexp_count(prefix, lit(_WORD_PATTERN))
        return struct(
            index.alias("number"), xxhash64(line).alias("hash"), n_words.alias("words")
        )

    trimmed = transform(
        split("value", "\n"), lambda line: btrim(line, lit(_WHITESPACE))
    )
    lines = transform(trimmed, build_line_struct)
    non_blank = F.filter(lines, lambda line: line["hash"] != xxhash64(lit("")))
    return evaluate_once(rows, "lines", non_blank).select(
        "key",
        col("lines.number").alias("numbers"),
        col("lines.hash").alias("hashes"),
        col("lines.words").alias("words"),
    )


def _find_duplicate_short_runs(
    hashed: DataFrame, window: int, long_words: int | None, frequent_copies: int | None
) -> DataFrame:
    """Return ``key``, ``start`` and ``last`` of long or frequent duplicates below window size."""
    run_structs = concat(
        *(_short_runs(length, long_words) for length in range(1, window))
    )
    runs = materialize(hashed.select("key", inline(run_structs)))
    position = struct("key", "start")
    run_stats = runs.groupBy("content", "is_long").agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    is_frequent = col("copies") >= frequent_copies if frequent_copies else lit(False)
    run_stats = run_stats.where("copies > 1").where(col("is_long") | is_frequent)
    joined = runs.join(materialize(run_stats.select("content", "first")), "content")
    return joined.where(position > col("first")).select("key", "start", "last")


def _short_runs(length: int, long_words: int | None) -> Column:
    """Return an array of all runs of ``length`` consecutive lines in a document."""

    def build_run_struct(start: Column) -> Column:
        n_words = sum(element_at("words", start + offset) for offset in range(length))
        return struct(
            xxhash64(F.slice("hashes", start, length)).alias("content"),
            (n_words >= long_words if long_words else lit(False)).alias("is_long"),
            element_at("numbers", start).alias("start"),
            element_at("numbers", start + length - 1).alias("last"),
        )

    n_runs = greatest(size("hashes") - length + 1, lit(0))
    return transform(
        F.slice(sequence(lit(1), size("hashes")), 1, n_runs), build_run_struct
    )


def _find_duplicate_windows(hashed: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``start`` and ``last`` of each window that duplicates an earlier one."""
    hashed = hashed.where(size("hashes") >= window)
    matches = hashed.join(_find_matching_positions(hashed, window), "key")
    dupes = find_duplicates(materialize(_extend_matches(matches, window)), "content")
    return dupes.select("key", "start", "last")


def _minimizer_position(start: Column, window: int) -> Column:
    """Return the 1-based position of the leftmost minimum hash in the window at ``start``."""
    hashes = F.slice("hashes", start, window)
    return (start + array_position(hashes, array_min(hashes)) - 1).cast("int")


def _find_matching_positions(hashed: DataFrame, window: int) -> DataFrame:
    """Return each ``key`` with the ``positions`` of its fingerprints also selected elsewhere."""
    starts = sequence(lit(1), size("hashes") - window + 1)
    positions = array_distinct(
        transform(starts, lambda start: _minimizer_position(start, window))
    )
    minimizers = transform(
        positions, lambda pos: struct(pos, element_at("hashes", pos))
    )
    fingerprints = hashed.select(
        "key", inline(minimizers).alias("position", "fingerprint")
    )
    shared = materialize(fingerprints.groupBy("fingerprint").count().where("count > 1"))
    matches = fingerprints.join(shared, "fingerprint", "left_semi")
    return matches.groupBy("key").agg(collect_list("position").alias("positions"))


def _extend_matches(matches: DataFrame, window: int) -> DataFrame:
    """Expand each matching position into the windows that selected it as their minimizer."""

    def expand_windows(position: Column) -> Column:
        min_start = greatest(position - window + 1, lit(1))
        max_start = least(position, size("hashes") - window + 1)
        starts = F.filter(
            sequence(min_start, max_start),
            lambda s: _minimizer_position(s, window) == position,
        )
        return transform(
            starts,
            lambda start: struct(
                F.slice("hashes", start, window).alias("content"),
                element_at("numbers", start).alias("start"),
                element_at("numbers", start + window - 1).alias("last"),
            ),
        )

    return matches.select(
        "key", inline(flatten(transform("positions", expand_windows)))
    )
