"""Helpers for row images: database rows stored as arrays of ``(col_name, col_value)`` cells.

Cells are stored in sorted arrays rather than maps because Spark can compare and group by arrays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    get,
    lit,
    reverse,
    size,
    sort_array,
    when,
)

from clickhub.functions.text import parse_unsigned_integer

CELLS_TYPE = "array<struct<col_name:string,col_value:string>>"
AMOUNT_DIGITS = 12


def empty_cells() -> Column:
    return array().cast(CELLS_TYPE)


def normalize_cells(cells: Column) -> Column:
    """Drop cells with null names, deduplicate by name (keeping the last value) and sort by name."""
    names = cells["col_name"]
    distinct_names = array_except(names, array(lit(None).cast("string")))

    def is_last_occurrence(cell: Column, index: Column) -> Column:
        return index == size(cells) - array_position(reverse(names), cell["col_name"])

    has_unique_names = size(distinct_names) == size(cells)
    return sort_array(
        when(has_unique_names, cells).otherwise(F.filter(cells, is_last_occurrence))
    )


def cell(name: str, cells_col: str = "cols") -> Column:
    """Return the value for ``name`` in a column of normalized cells, or null if absent."""
    row_image = col(cells_col)
    index = array_position(row_image["col_name"], name).cast("int") - 1
    return get(row_image, index)["col_value"]


def cents(name: str) -> Column:
    """Parse cell ``name`` as an amount in cents; return null unless it is an unsigned integer."""
    return parse_unsigned_integer(cell(name), AMOUNT_DIGITS)
