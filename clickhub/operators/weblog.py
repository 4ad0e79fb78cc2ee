"""Parse, judge and clean access-log lines. Everything here works on batches and streams.

A line reads ``guid address user - date time "METHOD request protocol" status bytes "referer"
"agent"``. Fields are found by position among its space-separated tokens; quotes play no part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    replace,
    rtrim,
    size,
    when,
    zeroifnull,
)

from clickhub.functions.text import (
    null_to_empty,
    parse_signed_integer,
    parse_unsigned_integer,
)
from clickhub.functions.times import epoch_micros, parse_iso_time
from clickhub.operators.frames import evaluate_once
from clickhub.sources.schemas import WEBLOG_COLUMNS

# Position of each field among a line's tokens. The agent is all that follows the referer.
TOKEN_POSITIONS = {
    "guid": 0,
    "remote_addr": 1,
    "remote_user": 2,
    "date": 4,
    "clock": 5,
    "request": 7,
    "status": 9,
    "body_bytes_sent": 10,
    "http_referer": 11,
    "agent": 12,
}
MIN_TOKENS = 12
FIRST_ERROR_STATUS = 400
BYTE_COUNT_DIGITS = 12
UNKNOWN_DATE = "unknown"


def _tokenize(lines: DataFrame) -> DataFrame:
    """Add ``_tokens``, which is null for a short line."""
    tokens = col("_tokens")
    split = evaluate_once(
        lines, "_tokens", F.split(rtrim("line"), " ", TOKEN_POSITIONS["agent"] + 1)
    )
    return split.withColumn("_tokens", when(size(tokens) >= MIN_TOKENS, tokens))


def _token(name: str) -> Column:
    return expr(f"get(_tokens, {TOKEN_POSITIONS[name]})")


def _event_date() -> Column:
    return when(_token("date").rlike(r"\S"), _token("date")).otherwise(UNKNOWN_DATE)


def tag_event_date(lines: DataFrame) -> DataFrame:
    """Add ``event_time``: the line's date token, unchecked, or ``unknown`` if it has none."""
    return _tokenize(lines).withColumn("event_time", _event_date()).drop("_tokens")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the fields of ``line`` as text, all null for a short line, and its ``event_time``.

    ``user_agent`` is the agent as the client sent it. ``http_user_agent`` is the form that the
    warehouse's tables have always held: the referer and the agent, run together without spaces.
    """
    copied = {name: _token(name) for name in WEBLOG_COLUMNS if name in TOKEN_POSITIONS}
    agent = when(copied["guid"].isNotNull(), null_to_empty(_token("agent")))
    combined = {
        "time_local": concat(_token("date"), lit(" "), _token("clock")),
        "http_user_agent": concat(copied["http_referer"], replace(agent, lit(" "))),
        "user_agent": agent,
        "event_time": _event_date(),
    }
    return _tokenize(lines).withColumns(copied | combined).drop("_tokens")


def flag_valid_requests(fields: DataFrame) -> DataFrame:
    """Add ``status_code``, ``valid`` and ``reject_reason``: short, bad_status or http_error."""
    reason = (
        when(col("status").isNull(), "short")
        .when(col("status_code").isNull(), "bad_status")
        .when(col("status_code") >= FIRST_ERROR_STATUS, "http_error")
    )
    coded = evaluate_once(
        fields, "status_code", parse_signed_integer(col("status"), "int")
    )
    return coded.withColumns({"reject_reason": reason, "valid": reason.isNull()})


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and verdict. Other columns stay."""
    return flag_valid_requests(split_fields(lines))


def drop_invalid_requests(parsed: DataFrame) -> DataFrame:
    """Keep well-formed requests that succeeded or were redirected."""
    return parsed.where(col("valid"))


def drop_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Keep well-formed requests, failed ones included."""
    return parsed.where(col("status_code").isNotNull())


def exclude_pages(parsed: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop requests that equal a listed ``request`` exactly, query string included.

    There is no join hint: the planner broadcasts the list as long as its files are small.
    """
    return parsed.join(excluded.select("request"), "request", "left_anti")


def clean_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """The clean log: parsed lines that are valid and not excluded. Repeats and bad times stay."""
    return exclude_pages(drop_invalid_requests(parse_lines(lines)), excluded)


def classify_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Every parsed line with its ``outcome``: its reject reason, ``excluded`` or ``clean``."""
    listed = (
        excluded.select("request").distinct().withColumn("_listed", lit("excluded"))
    )
    outcome = coalesce("reject_reason", "_listed", lit("clean"))
    judged = parse_lines(lines).join(listed, "request", "left")
    return judged.withColumn("outcome", outcome).drop("_listed")


def add_timestamp(parsed: DataFrame) -> DataFrame:
    """Add ``ts``, the epoch seconds of ``time_local``; null if that isn't a valid time."""
    return evaluate_once(parsed, "ts", parse_iso_time(col("time_local")))


def filter_valid_timestamps(parsed: DataFrame) -> DataFrame:
    """The rows that have a valid time, with its epoch seconds in ``ts``."""
    return add_timestamp(parsed).where(col("ts").isNotNull())


def delay_seconds() -> Column:
    """How long after its own time the collector received a line; negative if before."""
    return (epoch_micros(col("received_at")) - col("ts") * 1_000_000) / 1_000_000


def bytes_sent() -> Column:
    """The size of the response, or 0 where the server logged none or nonsense."""
    return zeroifnull(parse_unsigned_integer(col("body_bytes_sent"), BYTE_COUNT_DIGITS))
