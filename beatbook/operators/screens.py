"""Map-side prefiltering of rows that cannot match on a join key.

The prefilter is a blocked Bloom filter stored as a table: a key's hash selects one row (block) and
one bit in each of its words. Its size is capped regardless of the key count, so it is always
broadcast. It has no false negatives but some false positives, so an exact check must follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from beatbook.operators.grouping import aggregate

# Two bytes per key give a false positive rate of about 0.1%. The bitmap is capped at 32 MB.
_BITMAP_WORD_COLUMNS = [f"_word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32
_MAX_BLOCKS = 2**19


class KeyPrefilter:
    """A null-safe Bloom filter over the single column of `keys_df`, which should be materialized.

    Above about 16 million keys the filter is over capacity and `crowded` is true: there are still
    no false negatives, but the false positive rate keeps rising.
    """

    def __init__(self, keys_df: DataFrame) -> None:
        [(key, self._kind)] = keys_df.dtypes
        required_blocks = keys_df.count() // _KEYS_PER_BLOCK + 1
        self.crowded = required_blocks > _MAX_BLOCKS
        self._size = min(required_blocks, _MAX_BLOCKS)
        block_expr, bit_masks = self._places(key)
        word_exprs = (f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items())
        # Each task touches nearly every block, so keys are cheaper to shuffle than partial blocks.
        partitioned_keys = keys_df.repartition(expr(block_expr))
        self._blocks = aggregate(
            partitioned_keys, [f"{block_expr} AS _block"], *word_exprs
        )

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add column `name`: true if `key` may be in the filter, null if it definitely is not."""
        blocks = self._blocks.selectExpr("*", f"true AS {name}")
        return self._join(rows, key, blocks, "left").drop(
            "_block", *_BITMAP_WORD_COLUMNS
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches on `key`."""
        return tuple(
            self._join(rows, key, self._blocks, how)
            for how in ("left_semi", "left_anti")
        )

    def _join(
        self, rows: DataFrame, key: str, blocks: DataFrame, how: str
    ) -> DataFrame:
        block_expr, bit_masks = self._places(key)
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0" for word, mask in bit_masks.items()
        )
        return rows.join(
            broadcast(blocks), expr(f"{block_expr} = _block AND {all_bits_set}"), how
        )

    def _places(self, key: str) -> tuple[str, dict[str, str]]:
        """Return SQL for a key's block index and for its bit mask in each word."""
        typed_key = f"try_cast({key} AS {self._kind})"
        bit_masks = {
            word: f"shiftleft(1L, int(shiftright(xxhash64(1, {typed_key}), {6 * index}) & 63))"
            for index, word in enumerate(_BITMAP_WORD_COLUMNS)
        }
        return f"pmod(xxhash64(0, {typed_key}), {self._size})", bit_masks
