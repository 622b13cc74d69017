"""A size-bounded Bloom filter over join keys, built and queried using only DataFrame functions.

The filter is a table of pages, each a Spark bitmap. All bits for a key are on the same page, so a membership
test needs only one broadcast join. There are no false negatives, and false positives are rare.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from seqrec.functions.columns import all_of, unique_column_name
from seqrec.runtime import materialize

PAGE_BYTES = 4096
_PAGE_BITS = 8 * PAGE_BYTES
_NUM_HASHES = 3
# Target and minimum bits per key, giving false positive rates of about 0.5% and 40% respectively.
_WANTED_BITS, _FEWEST_BITS = 16, 2.25


def _page_index(key_col: str, num_pages: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_pages))


def _bit_positions(key_col: str) -> list[Column]:
    return [
        pmod(xxhash64(key_col, lit(i)), lit(_PAGE_BITS)) for i in range(_NUM_HASHES)
    ]


def _is_bit_set(bitmap: Column, position: Column) -> Column:
    byte = substring(bitmap, shiftright(position, 3).cast("int") + 1, lit(1))
    return getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")
    ).eqNullSafe(1)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter. ``pages`` is the total page count, and ``bitmaps`` stores only the non-empty pages."""

    bitmaps: DataFrame
    pages: int

    @classmethod
    def of(
        cls, df: DataFrame, key_col: str, num_keys: int, max_bytes: int
    ) -> BloomFilter | None:
        """Build a filter for ``num_keys`` keys within ``max_bytes``, or return None if it would reject few rows."""
        num_pages = min(
            num_keys * _WANTED_BITS // _PAGE_BITS + 1, max_bytes // PAGE_BYTES
        )
        if num_pages * _PAGE_BITS <= num_keys * _FEWEST_BITS:
            return None
        # Repartition first: every task touches every page, so partial bitmaps cost more to shuffle than bit positions.
        bits = df.select(
            _page_index(key_col, num_pages).alias("page"),
            array(*_bit_positions(key_col)).alias("places"),
        ).repartition("page")
        bits = bits.select("page", explode("places").alias("place"))
        return cls(
            materialize(
                bits.groupBy("page").agg(bitmap_construct_agg("place")), "key-filter"
            ),
            num_pages,
        )

    def split(self, df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        ``key_col`` must have the same data type as the keys used to build the filter.
        """
        page_col = unique_column_name(df, "page")
        bitmap_col = unique_column_name(df, "bitmap")
        bitmaps = broadcast(self.bitmaps.toDF(page_col, bitmap_col))
        joined_df = df.join(
            bitmaps, _page_index(key_col, self.pages) == col(page_col), "left"
        )
        might_contain = all_of(
            _is_bit_set(col(bitmap_col), position)
            for position in _bit_positions(key_col)
        )
        return joined_df.filter(might_contain).drop(
            page_col, bitmap_col
        ), joined_df.filter(~might_contain).drop(page_col, bitmap_col)
