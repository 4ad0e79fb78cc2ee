import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from clickhub.llm import repeats
from clickhub.llm.arrays import splitmix64
from clickhub.llm.repeats import HOT_KEY_THRESHOLD, Postings, find_repeated_postings
from tests.support import values


@pytest.mark.parametrize("fan_out_bits", [10, 2])
def test_returns_exactly_the_repeated_postings_with_single_or_multiple_shuffles(
    spark, fan_out_bits
):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 500 = 1 THEN -2 ELSE id * id % 19997 END"
    df = spark.range(0, 15_000, numPartitions=5).selectExpr(
        "id", f"{value_expr} AS value"
    )

    def emit_postings(batch):
        yield Postings(splitmix64(batch["value"].to_numpy()), [batch["id"].to_numpy()])

    ids_by_value = defaultdict(list)
    for row_id, value in values(df):
        ids_by_value[value].append(row_id)
    repeated_df = find_repeated_postings(
        df, emit_postings, ["id"], 10_000_000, fan_out_bits
    )
    assert values(
        repeated_df.selectExpr("id", "IF(crowded, NULL, first_id)")
    ) == sorted(
        (row_id, None if len(group) > HOT_KEY_THRESHOLD else group[0])
        for group in ids_by_value.values()
        for row_id in group
        if len(group) > 1
    )


def test_packing_does_not_duplicate_postings_in_memory():
    num_postings = 1_200_000
    chunk_size = 30_000
    num_payload_cols = 6
    id_chunks = (
        np.arange(start, start + chunk_size)
        for start in range(0, num_postings, chunk_size)
    )
    matrices = (
        repeats._postings_to_matrix(
            Postings(splitmix64(ids), [ids % 7] * num_payload_cols), 8
        )
        for ids in id_chunks
    )
    tracemalloc.start()
    try:
        num_packed = sum(
            batch["postings"].sum().as_py() for batch in repeats._pack(matrices, 8, 0)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_packed == num_postings
    assert peak_bytes < 2 * 8 * (2 + num_payload_cols) * repeats._BUFFER_POSTINGS
