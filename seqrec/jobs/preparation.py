"""Prepare raw interaction logs for training: clean, encode, group into sequences, write and report.

Sequences are written as bounded-length segments, so a very long user history spans several records instead of
failing the job. Each run writes a new version of its output folder, superseding the previous one.
Jobs that accept ``whole`` return one row per user when it is true, and one row per segment otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from seqrec.functions.actions import pack_actions
from seqrec.functions.arrays import full_like
from seqrec.functions.items import clean_title, title_year
from seqrec.functions.randomness import DEFAULT_SEED
from seqrec.operators.dictionaries import (
    RATING_USER_FEATURES,
    encode_watch_profiles,
    dense_codes,
    encode_categorical,
)
from seqrec.operators.filters import (
    MIN_REVIEWS,
    kcore_filter,
    split_users_by_id,
    users_in_every_log,
)
from seqrec.operators.groups import lookup_join
from seqrec.operators.profiling import dataset_stats, sequence_stats
from seqrec.operators.samples import (
    HISTORY_LENGTH,
    TRAIN_CANDIDATES,
    sequence_ranking_samples,
    sequence_training_rows,
    train_and_eval_rows,
)
from seqrec.operators.sequences import (
    RATINGS,
    WATCH_ORDER,
    SequenceLayout,
    drop_null_rows,
    join_segments,
    join_user_features,
    sequence_entries,
    sequence_segments,
)
from seqrec.runtime import run_concurrently, materialize, store
from seqrec.sources.sequence_files import (
    scan_sharded_sequences,
    sink_sequence_csv,
    sink_split_csv,
)
from seqrec.sources.versions import JobResult, VersionedFolder

_REVIEWS_LAYOUT = SequenceLayout(
    ("unix_timestamp", "item_code", "rating"),
    {**RATINGS.lists, "item_ids": "item_code"},
)
_PAIRS_LAYOUT = SequenceLayout(("item_id",), {"item_ids": "item_id"})
_WATCHES_LAYOUT = SequenceLayout(
    WATCH_ORDER,
    {
        name: name
        for name in (
            "video_id",
            "time_ms",
            "action_weights",
            "play_time_ms",
            "duration_ms",
        )
    },
)


def with_title_parts(movies: DataFrame) -> DataFrame:
    return movies.withColumns(
        {"year": title_year("title"), "cleaned_title": clean_title("title")}
    )


def _check_item_count(actual: int, expected: int | None) -> None:
    if expected is not None and actual != expected:
        raise ValueError(f"Expected {expected} distinct items, found {actual}")


def _compute_length_stats(segments: DataFrame) -> dict:
    first_segments = segments.filter(col("first_position") == 0)
    return (
        first_segments.agg(count("*").alias("sequences"), *sequence_stats("length"))
        .first()
        .asDict()
    )


def _build_result_df(
    segments: DataFrame, layout: SequenceLayout, whole: bool
) -> DataFrame:
    return (
        join_segments(segments, list(layout.lists))
        if whole
        else segments.drop("length")
    )


def prepare_ratings(
    ratings: DataFrame,
    profiles: DataFrame | None,
    movies: DataFrame,
    output: str,
    expected_items: int | None = None,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Write processed ``ratings``, ``users`` and ``movies``, and ``sequences`` for all, train and test users.

    The raw log is scanned once; downstream steps read the cleaned copy. Returns the written ``segments`` (the same
    data as the sequence files) exploded to one row per interaction, with each user's split and encoded features.
    """
    spark = ratings.sparkSession
    input_observation = Observation()
    feature_cols = () if profiles is None else RATING_USER_FEATURES
    with VersionedFolder(spark, output).new_version() as run:

        def write_encoded_users() -> DataFrame | None:
            if profiles is None:
                return None
            return store(
                encode_categorical(
                    profiles.select("user_id", *feature_cols), feature_cols
                ),
                f"{run.path}/users",
            )

        def build_stats_and_segments() -> list:
            cleaned_df = store(
                drop_null_rows(
                    ratings.observe(input_observation, count("*").alias("rows"))
                ),
                f"{run.path}/ratings",
            )
            collect_stats = dataset_stats(cleaned_df, "movie_id").first
            return run_concurrently(
                spark,
                collect_stats,
                lambda: store(
                    sequence_segments(cleaned_df, RATINGS), f"{run.path}/segments"
                ),
            )

        (stats, segments), users, _ = run_concurrently(
            spark,
            build_stats_and_segments,
            write_encoded_users,
            lambda: with_title_parts(movies).write.parquet(f"{run.path}/movies"),
        )
        _check_item_count(stats["items"], expected_items)
        segments = segments.withColumn("split", split_users_by_id(stats["users"])).drop(
            "length"
        )
        if users is not None:
            segments = join_user_features(segments, users)
        sink_split_csv(segments, f"{run.path}/sequences", seed)
        run.report.update(
            stats.asDict(),
            dropped_rows=input_observation.get["rows"] - stats["interactions"],
        )
    interactions = sequence_entries(segments, RATINGS)
    return JobResult(
        interactions.select(
            "user_id", "position", *RATINGS.lists.values(), "split", *feature_cols
        ),
        run,
    )


def prepare_reviews(
    reviews: DataFrame,
    output: str,
    expected_items: int | None = None,
    min_reviews: int = MIN_REVIEWS,
    seed: int = DEFAULT_SEED,
    whole: bool = True,
) -> JobResult:
    """Drop rare users and items, map string IDs to contiguous integers, and write sequences of ``min_reviews`` or more."""
    spark = reviews.sparkSession
    non_null_df = drop_null_rows(reviews)
    filtered_df = materialize(
        kcore_filter(non_null_df, min_reviews), "frequent_reviews"
    )
    user_codes, item_codes, stats_before, stats_after = run_concurrently(
        spark,
        lambda: dense_codes(filtered_df, "user_id", "user_code"),
        lambda: dense_codes(filtered_df, "item_id", "item_code"),
        dataset_stats(non_null_df, "item_id").first,
        dataset_stats(filtered_df, "item_id").first,
    )
    _check_item_count(item_codes.size, expected_items)
    segments = sequence_segments(
        lookup_join(filtered_df, item_codes.rows, "item_id", "inner"), _REVIEWS_LAYOUT
    ).filter(col("length") >= min_reviews)
    segments = join_user_features(segments, user_codes.rows, "inner").select(
        col("user_code").alias("user_id"),
        col("user_id").alias("source_user_id"),
        "length",
        "first_position",
        *_REVIEWS_LAYOUT.lists,
    )
    with VersionedFolder(spark, output).new_version() as run:
        segments = store(segments, f"{run.path}/segments")
        length_stats, _ = run_concurrently(
            spark,
            lambda: _compute_length_stats(segments),
            lambda: sink_sequence_csv(
                segments.drop("length"), f"{run.path}/sequences", seed
            ),
        )
        run.report.update(
            length_stats, before=stats_before.asDict(), after=stats_after.asDict()
        )
    return JobResult(_build_result_df(segments, _REVIEWS_LAYOUT, whole), run)


def prepare_pairs(
    pairs: DataFrame, output: str, seed: int = DEFAULT_SEED, whole: bool = True
) -> JobResult:
    """Write sequences for all, train and test users from (user, item) pairs.

    Pairs have no rating or timestamp, so the user ID and item ID respectively are used as placeholders.
    """
    placeholder_cols = {
        "ratings": full_like("item_ids", "user_id"),
        "timestamps": col("item_ids"),
    }
    with VersionedFolder(pairs.sparkSession, output).new_version() as run:
        segments = store(
            sequence_segments(materialize(pairs, "pairs"), _PAIRS_LAYOUT),
            f"{run.path}/segments",
        )
        run.report.update(_compute_length_stats(segments))
        derived_cols = {
            **placeholder_cols,
            "split": split_users_by_id(run.report["sequences"]),
        }
        sink_split_csv(
            segments.drop("length").withColumns(derived_cols),
            f"{run.path}/sequences",
            seed,
        )
    return JobResult(
        _build_result_df(segments, _PAIRS_LAYOUT, whole).withColumns(derived_cols), run
    )


def prepare_watches(
    events: DataFrame,
    profiles: DataFrame,
    output: str,
    require_every_log: bool = True,
    whole: bool = True,
) -> JobResult:
    """Merge consecutive behaviour logs into one sequence per user with a profile, packing actions and encoding features."""
    spark = events.sparkSession
    users, segments = run_concurrently(
        spark,
        lambda: encode_watch_profiles(profiles),
        lambda: sequence_segments(
            events.withColumn("action_weights", pack_actions()), _WATCHES_LAYOUT
        ),
    )
    if require_every_log:
        users = users.join(users_in_every_log(events), "user_id", "semi")
    with VersionedFolder(spark, output).new_version() as run:
        users = store(users, f"{run.path}/users")
        segments = store(
            join_user_features(segments, users, "inner"), f"{run.path}/segments"
        )
        length_stats, _ = run_concurrently(
            spark,
            lambda: _compute_length_stats(segments),
            lambda: sink_sequence_csv(
                segments.drop("length"), f"{run.path}/sequences", brackets=True
            ),
        )
        run.report.update(length_stats)
    return JobResult(_build_result_df(segments, _WATCHES_LAYOUT, whole), run)


def write_training_rows(
    interactions: DataFrame,
    output: str,
    length: int = HISTORY_LENGTH,
    newest_first: bool = False,
    id_shift: int = 0,
) -> JobResult:
    """Write leave-last-out samples, partitioned by split (``train`` and ``eval``).

    ``interactions`` is either a cleaned rating log or exploded prepared sequences, which are ordered by ``position``.
    """
    samples = train_and_eval_rows(interactions, length, newest_first, id_shift)
    with VersionedFolder(interactions.sparkSession, output).new_version() as run:
        samples = store(samples, run.path, partition_by="split")
    return JobResult(samples, run)


def sharded_evaluation_rows(
    spark: SparkSession, folder: str, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Build globally indexed evaluation rows from a sharded dataset, shifting its zero-based item IDs by one."""
    return sequence_training_rows(
        scan_sharded_sequences(spark, folder), length, id_shift=1
    ).drop("history_ratings")


def sharded_ranking_samples(
    spark: SparkSession, folder: str, candidates: int = TRAIN_CANDIDATES
) -> DataFrame:
    """Build ranking samples from a sharded dataset. The source has no timestamps, so a constant is used."""
    sequences = scan_sharded_sequences(spark, folder).select(
        "user_id", "shard", "item_ids", "ratings"
    )
    timestamped_df = sequences.withColumn(
        "timestamps", full_like("item_ids", lit(1).cast("bigint"))
    )
    return sequence_ranking_samples(timestamped_df, candidates)
