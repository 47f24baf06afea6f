"""Item co-occurrence counts across baskets, computed by block matrix multiplication.

If X is the binary basket-by-item matrix, the counts are X'X. Each task computes the product for
its partition and Spark sums the partial results. Item pairs within a basket are never exploded
into rows, so a basket containing every item costs no more than any other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import aliased_columns

# Split items into tiles so each task holds one 256 x 256 matrix regardless of the item count.
_TILE_WORDS = 4
_TILE_ITEMS = 64 * _TILE_WORDS


def pack_baskets(purchases: DataFrame) -> DataFrame:
    """Pack `(basket, item)` rows into `(basket, tile, bits)` bitmaps. Item ids start at 0."""
    word_exprs = ", ".join(
        f"bit_or(if(item % {_TILE_ITEMS} DIV 64 = {word_index}, shiftleft(1L, int(item % 64)), 0L))"
        for word_index in range(_TILE_WORDS)
    )
    tiles = purchases.groupBy(
        "basket", *aliased_columns(tile=f"item DIV {_TILE_ITEMS}")
    )
    return tiles.agg(*aliased_columns(bits=f"array({word_exprs})"))


def count_pairs(baskets: DataFrame, item_count: int) -> DataFrame:
    """Return `(item_a, item_b, baskets)` co-occurrence counts for item_a <= item_b.

    Expects materialized `pack_baskets` output. Rows where item_a = item_b give the basket count
    for that single item.
    """

    def to_incidence_matrix(bits: pa.ListArray) -> np.ndarray:
        packed_bytes = bits.flatten().to_numpy().astype("<i8").view(np.uint8)
        return (
            np.unpackbits(packed_bytes, bitorder="little")
            .reshape(len(bits), -1)
            .astype(np.float32)
        )

    def to_record_batch(
        tile_pair: tuple[int, int], counts: np.ndarray
    ) -> pa.RecordBatch:
        rows, columns = np.nonzero(
            np.triu(counts) if tile_pair[0] == tile_pair[1] else counts
        )
        return pa.record_batch(
            {
                "item_a": tile_pair[0] * _TILE_ITEMS + rows,
                "item_b": tile_pair[1] * _TILE_ITEMS + columns,
                "baskets": counts[rows, columns],
            }
        )

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pair, counts = None, None
        for batch in batches:
            keys = np.column_stack(
                [batch["tile_a"].to_numpy(), batch["tile_b"].to_numpy()]
            )
            starts = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1]
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                tile_pair = tuple(keys[start])
                block = batch[start:end]
                if tile_pair != current_pair:
                    if current_pair:
                        yield to_record_batch(current_pair, counts)
                    current_pair = tile_pair
                    counts = np.zeros((_TILE_ITEMS, _TILE_ITEMS), np.int64)
                counts += (
                    to_incidence_matrix(block["bits_a"]).T
                    @ to_incidence_matrix(block["bits_b"])
                ).astype(np.int64)
        if current_pair:
            yield to_record_batch(current_pair, counts)

    left = baskets.toDF("basket", "tile_a", "bits_a")
    if item_count <= _TILE_ITEMS:
        blocks = left.selectExpr(
            "tile_a", "bits_a", "tile_a AS tile_b", "bits_a AS bits_b"
        )
    else:
        blocks = (
            left.join(baskets.toDF("basket", "tile_b", "bits_b"), "basket")
            .filter("tile_a <= tile_b")
            .drop("basket")
            .hint("rebalance", "tile_a", "tile_b")
            .sortWithinPartitions("tile_a", "tile_b")
        )
    partial_counts = blocks.mapInArrow(
        multiply_blocks, "item_a bigint, item_b bigint, baskets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )
