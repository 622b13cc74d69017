"""Parsers for model serving text files: requests, results, endpoint metrics, accuracy logs and run lists.

Each parser takes a DataFrame with a ``line`` column and preserves other columns, such as ``path`` and ``line_no``.
Blank lines are skipped. A line is well-formed if it is a single JSON object that matches the schema.
Nulls are treated as missing, unknown fields are ignored and quoted numbers are treated as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from seqrec.functions.columns import is_finite, alias_columns, all_not_null, trunc_div
from seqrec.functions.decoding import (
    is_whole,
    is_json_null,
    json_integer,
    json_number,
    json_object,
    json_text,
    parse_json_line,
    trimmed,
    unpack_floats,
)
from seqrec.runtime import with_columns_no_inline, repartition_if_small


def _parse_json_object(
    lines: DataFrame, schema: str, text: Column | None = None
) -> DataFrame:
    non_blank_lines = repartition_if_small(lines.filter(trimmed("line") != ""))
    parsed = with_columns_no_inline(
        non_blank_lines,
        _parsed=parse_json_line(trimmed("line") if text is None else text, schema),
    )
    return parsed.withColumn("_object", json_object("_parsed")).drop("_parsed")


def _extract_validated_fields(parsed: DataFrame, is_valid: Column) -> DataFrame:
    field_names = parsed.schema["_object"].dataType.names
    validated = parsed.withColumn("well_formed", isnotnull("_object") & is_valid)
    fields = {
        name: when(col("well_formed"), col(f"_object.{name}")) for name in field_names
    }
    return validated.withColumns(fields).drop("_object")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse request lines, adding ``well_formed`` and the optional ``user_id``, ``sequence`` and ``top_k``."""
    parsed = _parse_json_object(
        lines, "struct<user_id: bigint, sequence: array<bigint>, top_k: bigint>"
    )
    is_sequence_valid = isnull("_object.sequence") | is_whole("_object.sequence")
    return _extract_validated_fields(
        parsed, is_sequence_valid & (coalesce("_object.top_k", lit(0)) >= 0)
    )


def parse_results(lines: DataFrame) -> DataFrame:
    """Parse result lines, adding ``well_formed`` and the optional ``user_id`` and ``item_ids``."""
    parsed = _parse_json_object(
        lines, "struct<user_id: bigint, item_ids: array<bigint>>"
    )
    return _extract_validated_fields(
        parsed, isnull("_object.item_ids") | is_whole("_object.item_ids")
    )


def parse_delivered_recommendations(lines: DataFrame) -> DataFrame:
    """Parse result lines, keeping those with non-null ``user_id`` and ``item_ids``."""
    return (
        parse_results(lines)
        .filter(all_not_null(["user_id", "item_ids"]))
        .drop("line", "well_formed")
    )


def parse_runs(lines: DataFrame) -> DataFrame:
    """Return ``run_id``, ``experiment``, ``status`` and ``start_time`` for each well-formed line."""
    parsed = _parse_json_object(
        lines,
        "struct<run_id: variant, experiment: variant, status: variant, start_time: bigint>",
    )
    string_fields = {
        name: json_text(col(f"_object.{name}"))
        for name in ("run_id", "experiment", "status")
    }
    runs = parsed.select(*alias_columns(string_fields), "_object.start_time")
    return runs.filter(all_not_null(runs.columns))


def parse_endpoint_calls(lines: DataFrame) -> DataFrame:
    """Return ``endpoint``, ``time_ms`` and a ``metrics`` array for each well-formed line.

    Each line defines its metrics under ``_log`` and stores their values as top-level numeric fields.
    Each array element has ``metric``, ``unit`` and ``value``, which is null if missing from the line.
    """
    fields = col("_object")
    header_schema = "struct<Timestamp: variant, Metrics: array<struct<Name: variant, Unit: variant>>>"
    calls = with_columns_no_inline(
        _parse_json_object(lines, "map<string, variant>"),
        _header=fields["_log"].try_cast(header_schema),
    )

    def parse_metric_definition(metric: Column) -> Column:
        return struct(
            json_text(metric["Name"]).alias("metric"),
            json_text(metric["Unit"]).alias("unit"),
        )

    def with_value(metric: Column) -> Column:
        return metric.withField("value", json_number(fields[metric["metric"]]))

    def is_valid_metric(metric: Column) -> Column:
        is_numeric_or_null = metric["value"].isNotNull() | is_json_null(
            fields[metric["metric"]]
        )
        return (
            metric["metric"].isNotNull()
            & metric["unit"].isNotNull()
            & is_numeric_or_null
        )

    calls = with_columns_no_inline(
        calls,
        endpoint=json_text(fields["EndpointName"]),
        time_ms=json_integer(col("_header.Timestamp")),
        metrics=transform(
            transform("_header.Metrics", parse_metric_definition), with_value
        ),
    )
    has_unique_names = size(array_distinct("metrics.metric")) == size("metrics")
    columns = ["endpoint", "time_ms", "metrics"]
    return calls.filter(
        all_not_null(columns) & forall("metrics", is_valid_metric) & has_unique_names
    ).select(*columns)


def scan_metric_events(lines: DataFrame) -> DataFrame:
    """Return metric observations in long format: ``endpoint``, ``time_ms``, ``metric``, ``unit`` and ``value``."""
    return (
        parse_endpoint_calls(lines)
        .select("endpoint", "time_ms", inline("metrics"))
        .filter(isnotnull("value"))
    )


def scan_prediction_log(lines: DataFrame) -> DataFrame:
    """Parse accuracy log entries, adding ``well_formed`` and a ``candidates`` array of prediction, label and weight.

    The log is a JSON array with one entry per line. Each entry's ``data`` holds 3n + 1 hex-encoded floats:
    n predictions, n labels, n weights and the count n, which must be consistent with the payload length.
    """
    entries = lines.filter(~trimmed("line").isin("[", "]"))
    text = trimmed("line")
    entry_json = left(text, length(text) - text.endswith(",").cast("int"))
    parsed = _parse_json_object(entries, "struct<data: variant>", entry_json)
    decoded = with_columns_no_inline(
        parsed, _floats=unpack_floats(json_text(col("_object.data")))
    )

    n = trunc_div(size("_floats"), 3).cast("int")
    field_arrays = [
        F.slice("_floats", n * i + 1, n).alias(name)
        for i, name in enumerate(["prediction", "label", "weight"])
    ]

    def is_valid_candidate(candidate: Column) -> Column:
        has_valid_weight = (candidate["weight"] >= 0) & is_finite(candidate["weight"])
        has_binary_label = (candidate["label"] == 0) | (candidate["label"] == 1)
        return (
            candidate["prediction"].between(0, 1) & has_binary_label & has_valid_weight
        )

    count_matches = (size("_floats") % 3 == 1) & (
        try_element_at("_floats", lit(-1)) == n
    )
    return (
        decoded.withColumn("candidates", arrays_zip(*field_arrays))
        .withColumn(
            "well_formed",
            coalesce(
                count_matches & forall("candidates", is_valid_candidate), lit(False)
            ),
        )
        .drop("_object", "_floats")
    )
