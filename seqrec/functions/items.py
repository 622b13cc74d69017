"""Item features: title parts, hashed tokens and id ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, pmod, right, transform, xxhash64

from seqrec.functions.arrays import jagged_to_dense
from seqrec.functions.columns import ColumnLike, as_column, trunc_div

_YEAR_SUFFIX = " (YYYY)"


def _drop_last_chars(text: ColumnLike, num_chars: int) -> Column:
    return left(as_column(text), length(text) - num_chars)


def clean_title(title: ColumnLike) -> Column:
    """Extract ``Name`` from ``Name (YYYY)`` by position, without validating the format."""
    return _drop_last_chars(title, len(_YEAR_SUFFIX))


def title_year(title: ColumnLike) -> Column:
    """Extract ``YYYY`` as a string from ``Name (YYYY)`` by position, without validating the format."""
    return right(_drop_last_chars(title, 1), lit(4))


def hash_feature(value: ColumnLike, table_size: int) -> Column:
    """Map an id to a row index in an embedding table of the given size."""
    return pmod(as_column(value).cast("bigint"), lit(table_size))


def hash_item_tokens(tokens: ColumnLike, num_buckets: ColumnLike, width: int) -> Column:
    """Hash each token to a bucket and truncate or pad to a fixed width. The hash is stable across runs."""
    return jagged_to_dense(
        transform(tokens, lambda token: pmod(xxhash64(token), as_column(num_buckets))),
        width,
    )


def item_category(item_id: ColumnLike, items_per_category: int) -> Column:
    """Return an item's category, assuming that categories cover contiguous id ranges starting at 0."""
    return trunc_div(item_id, items_per_category)
