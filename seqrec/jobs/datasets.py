"""Dataset registries: load and prepare raw and public datasets, sample expanded ones, and configure synthetic ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seqrec.functions.actions import pack_actions
from seqrec.jobs.preparation import (
    prepare_pairs,
    prepare_ratings,
    prepare_reviews,
    prepare_watches,
    sharded_evaluation_rows,
    sharded_ranking_samples,
)
from seqrec.operators.groups import SkewAwareGroups
from seqrec.operators.periods import PeriodLayout
from seqrec.operators.sequences import WATCH_ORDER
from seqrec.operators.synthetic import GeneratorSettings
from seqrec.runtime import create_local_df, store
from seqrec.sources.delimited import (
    scan_delimited,
    scan_headerless,
    scan_ordered_logs,
    scan_viewer_profiles,
)
from seqrec.sources.pair_blocks import scan_pair_blocks
from seqrec.sources.sequence_files import read_shard_counts
from seqrec.sources.tables import USER_PROFILE_SCHEMA, SCHEMAS, read_table
from seqrec.sources.versions import JobResult, VersionedFolder

PrepareFn = Callable[..., JobResult]
Entry = TypeVar("Entry")

INTERACTION_SCHEMA = "dataset string, user_id string, item_id string, rating double, source_time bigint, position bigint, action bigint"


def _get_registry_entry(registry: Mapping[str, Entry], name: str) -> Entry:
    if name not in registry:
        raise ValueError(f"Unknown data set {name!r}; choose from {sorted(registry)}")
    return registry[name]


def _read_rating_files(
    spark: SparkSession, paths: Sequence[str], scan: Callable[..., DataFrame]
) -> DataFrame:
    return scan(spark, list(paths)).toDF("user_id", "item_id", "rating", "source_time")


def _read_watch_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    events = scan_ordered_logs(spark, paths).select(
        "user_id", "video_id", "time_ms", pack_actions(), *WATCH_ORDER
    )
    user_groups = SkewAwareGroups.of(
        events.toDF("user_id", "item_id", "source_time", "action", *WATCH_ORDER),
        "user_id",
    )
    return user_groups.numbered(WATCH_ORDER, "position").rows().drop(*WATCH_ORDER)


# Reader function for each raw interaction file format.
RAW_FORMATS: dict[str, Callable[[SparkSession, Sequence[str]], DataFrame]] = {
    "ratings_colons": partial(
        _read_rating_files,
        scan=partial(scan_delimited, schema=SCHEMAS["ratings"], separator="::"),
    ),
    "ratings_csv": partial(
        _read_rating_files,
        scan=partial(scan_delimited, schema=SCHEMAS["ratings"], header=True),
    ),
    "reviews": partial(_read_rating_files, scan=scan_headerless),
    "watch": _read_watch_files,
}


def load_interactions(
    spark: SparkSession, paths_by_format: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read the files of each raw format and union them into one DataFrame with ``INTERACTION_SCHEMA``.

    Behaviour logs must be listed in order. ``position`` and ``action`` are null for all other formats.
    """
    interactions = create_local_df(spark, [], INTERACTION_SCHEMA)
    string_id_cols = {name: col(name).cast("string") for name in ("user_id", "item_id")}
    for format_name, paths in paths_by_format.items():
        read_fn = _get_registry_entry(RAW_FORMATS, format_name)
        if paths:
            source_df = read_fn(spark, paths).withColumns(
                {"dataset": lit(format_name), **string_id_cols}
            )
            interactions = interactions.unionByName(source_df, allowMissingColumns=True)
    return interactions


def _prepare_parquet_tables(
    spark: SparkSession, folder: str, output: str, expected_items: int | None = None
) -> JobResult:
    tables = [
        read_table(spark, folder, name)
        for name in ("ratings", "user_profiles", "movies")
    ]
    return prepare_ratings(*tables, output, expected_items)


def _prepare_colon_delimited_files(
    spark: SparkSession,
    folder: str,
    output: str,
    expected_items: int | None,
    encoding: str = "ISO-8859-1",
) -> JobResult:
    ratings = scan_delimited(spark, f"{folder}/ratings.dat", SCHEMAS["ratings"], "::")
    profiles = scan_delimited(
        spark, f"{folder}/users.dat", f"user_id bigint, {USER_PROFILE_SCHEMA}", "::"
    )
    movies = scan_delimited(
        spark, f"{folder}/movies.dat", SCHEMAS["movies"], "::", encoding=encoding
    )
    return prepare_ratings(ratings, profiles, movies, output, expected_items)


def _prepare_csv_files(
    spark: SparkSession,
    folder: str,
    output: str,
    expected_items: int | None,
    encoding: str = "UTF-8",
) -> JobResult:
    ratings = scan_delimited(
        spark, f"{folder}/ratings.csv", SCHEMAS["ratings"], header=True
    )
    movies = scan_delimited(
        spark, f"{folder}/movies.csv", SCHEMAS["movies"], header=True, encoding=encoding
    )
    return prepare_ratings(ratings, None, movies, output, expected_items)


def _prepare_pair_blocks(spark: SparkSession, folder: str, output: str) -> JobResult:
    return prepare_pairs(scan_pair_blocks(spark, folder), output)


def _prepare_book_reviews(
    spark: SparkSession, folder: str, output: str, expected_items: int | None
) -> JobResult:
    return prepare_reviews(
        scan_headerless(spark, f"{folder}/ratings_Books.csv"), output, expected_items
    )


def _prepare_behaviour_logs(
    spark: SparkSession, folder: str, output: str, size: str, parts: tuple[str, ...]
) -> JobResult:
    date_ranges = ("4_08_to_4_21", "4_22_to_5_08")
    log_paths = [
        f"{folder}/log_standard_{date_range}_{size}{part}.csv"
        for date_range in date_ranges
        for part in parts
    ]
    profiles = scan_viewer_profiles(spark, f"{folder}/user_features_{size}.csv")
    return prepare_watches(scan_ordered_logs(spark, log_paths), profiles, output)


def _prepare_expanded_shards(
    spark: SparkSession, folder: str, output: str, shape: str, task: str = "ranking"
) -> JobResult:
    samples = load_expanded_samples(spark, shape, folder, task)
    with VersionedFolder(spark, output).new_version() as run:
        samples = store(samples, run.path)
    return JobResult(samples, run)


# (user, item) expansion factors for each expanded dataset shape.
EXPANSIONS = {"16x32": (16, 32), "16x16384": (16, 16_384), "20x36864": (20, 36_864)}


def load_expanded_samples(
    spark: SparkSession, shape: str, folder: str, task: str = "ranking"
) -> DataFrame:
    """Load ``ranking`` or ``retrieval`` samples from a sharded dataset, validating its shard count against ``shape``."""
    expected_shards, _ = _get_registry_entry(EXPANSIONS, shape)
    if (actual_shards := len(read_shard_counts(spark, folder))) != expected_shards:
        raise ValueError(
            f"Data set {shape} has {expected_shards} shards, but the counts file lists {actual_shards}"
        )
    return {"ranking": sharded_ranking_samples, "retrieval": sharded_evaluation_rows}[
        task
    ](spark, folder)


# Preparation job for each public dataset. ``expected_items`` is the distinct item count of a complete copy.
DATASETS: dict[str, PrepareFn] = {
    "parquet": _prepare_parquet_tables,
    "ml-1m": partial(_prepare_colon_delimited_files, expected_items=3706),
    "ml-20m": partial(_prepare_csv_files, expected_items=26_744),
    "ml-1b": _prepare_pair_blocks,
    "ml-3b": partial(_prepare_expanded_shards, shape="16x32", task="retrieval"),
    "ml-13b": partial(_prepare_expanded_shards, shape="16x16384"),
    "ml-18b": partial(_prepare_expanded_shards, shape="20x36864"),
    "amzn-books": partial(_prepare_book_reviews, expected_items=695_762),
    "kuairand-1k": partial(_prepare_behaviour_logs, size="1k", parts=("",)),
    "kuairand-27k": partial(
        _prepare_behaviour_logs, size="27k", parts=("_part1", "_part2")
    ),
}

_LONG_LAYOUT = PeriodLayout(
    periods=100, train_periods=90, items_per_category=1_000_000_000 // 128
)
# (user count, generator settings) for each synthetic period dataset.
PERIOD_DATASETS = {
    "small": (150_000, GeneratorSettings()),
    "large": (5_000_000, GeneratorSettings(_LONG_LAYOUT, mean_history=100)),
}


def prepare_dataset(
    spark: SparkSession, name: str, folder: str, output: str, **options
) -> JobResult:
    """Run the preparation job registered for the named dataset.

    Rating and review datasets accept ``expected_items``; pass None to disable the completeness check.
    Datasets with a catalog file also accept that file's ``encoding``.
    """
    return _get_registry_entry(DATASETS, name)(spark, folder, output, **options)
