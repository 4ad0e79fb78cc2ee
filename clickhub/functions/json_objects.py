"""Strict parsing of JSON from upstream systems."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    md5,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from clickhub.functions.cells import CELLS_TYPE

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Resume at the previous match, skip strings and punctuation, and capture a number that isn't a key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into cells in source order; return null unless it is exactly one object.

    Non-string values are returned as JSON text, with numeric literals preserved exactly.

    The input's MD5 digest can't occur in the input, so it serves as a sentinel to work around two
    ``from_json`` limitations. First, content after the first value is ignored, so the input is
    parsed as the first element of an array ending with the sentinel. Second, decimals are converted
    to doubles, so numbers are parsed as strings delimited by the sentinel to preserve precision.
    """
    digest = md5(text)
    replacement = concat(lit('$1"'), digest, lit("$2"), digest, lit('"'))
    quoted_json = regexp_replace(text, lit(_NEXT_NUMBER_PATTERN), replacement)
    json_array = concat(lit("["), quoted_json, lit(',{"digest":"'), digest, lit('"}]'))

    def extract_members(objects: Column) -> Column:
        sentinel = try_element_at(get(objects, 1), lit("digest"))
        restored = transform_values(
            get(objects, 0), lambda _, value: _unquote_numbers(value, sentinel)
        )
        return when(sentinel == digest, map_entries(restored).cast(CELLS_TYPE))

    parsed_once = array(
        from_json(json_array, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    )
    return transform(parsed_once, extract_members)[0]


def is_object(text: Column, key: str) -> Column:
    """Check whether the value for ``key`` is a JSON object, not a string that looks like one."""
    return from_json(text, f"struct<`{key}`:map<string,string>>", STRICT_JSON_OPTIONS)[
        key
    ].isNotNull()


def _unquote_numbers(value: Column, sentinel: Column) -> Column:
    """Strip the sentinels and the quotes added around nested numbers."""
    for delimiter in (concat(lit('"'), sentinel), concat(sentinel, lit('"')), sentinel):
        value = replace(value, delimiter)
    return value


def json_text(*fields: Column | str) -> Column:
    """Serialize the fields as a single-line JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
