"""Decode lists, JSON objects and packed floats from strings. Malformed input yields null instead of an error."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    map_keys,
    replace,
    schema_of_variant,
    size,
    split,
    substring_index,
    try_to_binary,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, FloatType

from seqrec.functions.batches import from_ragged
from seqrec.functions.columns import ColumnLike, as_column, struct_of

# Regexes for numeric literals. Possessive quantifiers avoid a stack overflow when matching very long lists.
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?+\d++",
    "double": r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d\d?+)?+",
}
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}


def parse_list_strict(text: ColumnLike, element_type: str) -> Column:
    """Parse one or more comma-separated numbers with no whitespace. Validate the result with :func:`is_whole`."""
    text = as_column(text)
    pattern = _NUMBER_PATTERNS[element_type]
    return when(
        text.rlike(rf"\A{pattern}(?:,{pattern})*+\z"),
        split(text, ",").try_cast(f"array<{element_type}>"),
    )


def parse_list_lenient(text: ColumnLike, element_type: str) -> Column:
    """Parse ``1,2``, ``[1, 2]``, ``1`` or an empty string, ignoring empty tokens. Validate with :func:`is_whole`."""
    text = as_column(text)
    token_pattern = rf" *+(?:{_NUMBER_PATTERNS[element_type]})?+ *+"
    list_pattern = rf"{token_pattern}(?:,{token_pattern})*+"
    tokens = array_remove(split(replace(btrim(text, lit("[]")), lit(" ")), ","), "")
    return when(
        text.rlike(rf"\A(?:\[{list_pattern}\]|{list_pattern})\z"),
        tokens.try_cast(f"array<{element_type}>"),
    )


def is_whole(values: ColumnLike) -> Column:
    """Check that a parsed list is non-null and has no null elements, such as those caused by overflow."""
    return coalesce(forall(values, lambda value: value.isNotNull()), lit(False))


def format_list(values: ColumnLike, brackets: bool = False) -> Column:
    """Format a list as a comma-separated string without spaces. Null elements are written as ``null``."""
    text = array_join(as_column(values).cast("array<string>"), ",", "null")
    return concat(lit("["), text, lit("]")) if brackets else text


def trimmed(text: ColumnLike) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def parse_json_line(text: ColumnLike, object_type: str) -> Column:
    """Parse a JSON line into the struct that :func:`json_object` expects.

    Spark's parser stops after the first value. To detect trailing content, the line is wrapped in an array between
    two sentinel keys derived from the line's hash. A line that closes the array early either adds a key or loses a
    sentinel, which it can't forge.
    """
    line_hash = xxhash64(as_column(text)).cast("string")
    parts = (
        '{"fields":{"',
        line_hash,
        '":null,"":[',
        as_column(text),
        '],"=',
        line_hash,
        '":null}}',
    )
    schema = f"fields map<string, array<{object_type}>>, bad string"
    keys = array(line_hash, lit(""), concat(lit("="), line_hash))
    return struct_of(
        wrapper=from_json(concat(*map(lit, parts)), schema, _STRICT_JSON_OPTIONS),
        keys=keys,
    )


def json_object(parsed: ColumnLike) -> Column:
    """Extract the object from a parsed line. Return null unless the line is exactly one object of the declared type."""
    wrapper, keys = (as_column(parsed)[name] for name in ("wrapper", "keys"))
    objects = wrapper["fields"][""]
    is_valid = wrapper["bad"].isNull() & (map_keys(wrapper["fields"]) == keys)
    return when(is_valid & (size(objects) == 1), get(objects, 0))


def json_text(variant: Column) -> Column:
    """Extract a string from a variant. Return null for any other type."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def json_integer(variant: Column) -> Column:
    """Extract a bigint from a variant. Return null for any other type, including quoted numbers."""
    return when(schema_of_variant(variant) == "BIGINT", variant.try_cast("bigint"))


def json_number(variant: Column) -> Column:
    """Extract a number from a variant as a double. Return null for any other type, including quoted numbers."""
    type_name = substring_index(schema_of_variant(variant), "(", 1)
    return when(
        type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), variant.try_cast("double")
    )


def is_json_null(variant: Column) -> Column:
    return variant.isNull() | is_variant_null(variant)


def unpack_floats(hex_text: ColumnLike) -> Column:
    """Decode a hex string of little-endian 32-bit floats. Return null if it is invalid or ends in a partial float."""

    def unpack(blobs: pa.Array) -> pa.Array:
        floats = np.frombuffer(b"".join(blobs.drop_null().to_pylist()), "<f4")
        lengths = pc.binary_length(blobs).fill_null(0).to_numpy() // 4
        return from_ragged(
            floats, lengths, blobs.is_null().to_numpy(zero_copy_only=False)
        )

    blob = when(length(hex_text) % 8 == 0, try_to_binary(hex_text, lit("hex")))
    return arrow_udf(unpack, ArrayType(FloatType()))(blob)
