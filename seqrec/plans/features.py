"""Queries that compute user, movie and event features and load feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    split,
)

from seqrec.functions.actions import (
    ACTION_FLAGS,
    explode_actions,
    pack_actions,
    watchtime_to_actions,
)
from seqrec.functions.arrays import head
from seqrec.functions.columns import alias_columns, struct_of
from seqrec.functions.items import clean_title, hash_item_tokens, title_year
from seqrec.functions.times import (
    DAY_MS,
    HOUR_MS,
    encode_cyclical_time,
    epoch_to_timestamp,
)
from seqrec.functions.vectors import l2_normalize, layer_normalize
from seqrec.jobs.features import ingest_movies, ingest_user_records
from seqrec.operators import dictionaries, embeddings
from seqrec.operators.groups import SkewAwareGroups
from seqrec.operators.recency import gap_buckets, slot_buckets
from seqrec.operators.samples import (
    HISTORY_LENGTH,
    TRAIN_CANDIDATES,
    WATCHES,
    task_labels,
    watch_entries,
)
from seqrec.operators.sequences import (
    RATINGS,
    SequenceLayout,
    collect_lists,
    recent_entries,
    recent_sequences,
)
from seqrec.runtime import new_scratch_path, repartition_if_small
from seqrec.sources.tables import (
    VECTOR_WIDTH,
    read_non_null_rows,
    read_movie_vectors,
    read_table,
    read_tensor,
    read_user_vectors,
)

# Number of hash buckets for each movie feature, and the maximum number of tokens per feature.
TOKEN_BUCKETS = {"genres": 63, "title": 16_383, "year": 511}
TOKEN_SLOTS = 16
# Maps each play time threshold in milliseconds to an action weight, using the bits above the first five flags.
WATCH_TIME_ACTIONS = {30_000: 32, 60_000: 64, 100_000: 128}
FLAGS_BELOW_WATCH_TIME = ACTION_FLAGS[:5]
GROUP_OUTPUTS = 8


def ingest_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sequence records into a feature group and return each user's latest record and version count."""
    records = read_table(spark, data_dir, "sequence_records")
    return ingest_user_records(
        records, new_scratch_path(spark, "user_features")
    ).current()


def ingest_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalog, with year and cleaned title, into a feature group and return its current view."""
    feature_group = ingest_movies(
        read_table(spark, data_dir, "movies"), new_scratch_path(spark, "movie_features")
    )
    return feature_group.current().drop("versions")


def profile_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user feature value with its dense codes, assigned by sort order and by first appearance."""
    features = (*dictionaries.RATING_USER_FEATURES, *dictionaries.WATCH_USER_FEATURES)
    profiles = read_table(spark, data_dir, "user_profiles")
    dictionary = dictionaries.code_dictionary(
        profiles, features, dictionaries.PROFILE_ORDER
    )
    return dictionary.select(
        "feature", "sorted_code", "value", "first_seen_code", col("rows").alias("users")
    )


def movie_token_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each movie's genres, title and year, and hash the tokens into fixed-length arrays of bucket ids."""
    tokens = {
        "genres": split("genres", r"\|"),
        "title": split(clean_title("title"), " "),
        "year": array_compact(array(title_year("title"))),
    }
    features = [
        struct_of(
            feature=lit(name),
            size=size,
            tokens=head(coalesce(tokens[name], array()), TOKEN_SLOTS),
        )
        for name, size in TOKEN_BUCKETS.items()
    ]
    movie_features = read_table(spark, data_dir, "movies").select(
        "movie_id", inline(array(*features))
    )
    buckets = hash_item_tokens("tokens", "size", TOKEN_SLOTS).alias("buckets")
    return movie_features.select(
        "movie_id", "feature", "tokens", F.size("tokens").alias("length"), buckets
    )


def history_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recent movies and their category ids, for models that embed categories."""
    categories = dictionaries.movie_categories(read_table(spark, data_dir, "movies"))
    entries = recent_entries(
        read_non_null_rows(spark, data_dir, "ratings"), RATINGS, HISTORY_LENGTH
    )
    layout = SequenceLayout(
        RATINGS.order, {"item_ids": "movie_id", "category_ids": "category_id"}
    )
    return collect_lists(
        dictionaries.category_lookup(entries, categories), ["user_id"], layout
    )


def watch_action_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event's actions as bitmasks, with and without watch-time actions, and as a boolean vector."""
    weights = [
        *(1 << bit for bit in range(len(FLAGS_BELOW_WATCH_TIME))),
        *WATCH_TIME_ACTIONS.values(),
    ]
    return (
        read_table(spark, data_dir, "watch_log")
        .withColumn("base_action", pack_actions(FLAGS_BELOW_WATCH_TIME))
        .withColumn(
            "action",
            watchtime_to_actions("base_action", "play_time_ms", WATCH_TIME_ACTIONS),
        )
        .select(
            "line_no",
            "user_id",
            "base_action",
            "action",
            explode_actions("action", weights).alias("action_types"),
        )
    )


def watch_task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and weight of every classification and regression task for each user's candidate events."""
    events = watch_entries(read_table(spark, data_dir, "watch_log"))
    recent = recent_entries(
        events, WATCHES.only("actions", "watch_times"), TRAIN_CANDIDATES + 1
    )
    recent = recent.withColumn("events", count("*").over(Window.partitionBy("user_id")))
    candidates = recent.filter(
        (col("events") > TRAIN_CANDIDATES) & (col("recency") <= TRAIN_CANDIDATES)
    )
    return task_labels(candidates).select(
        "line_no", "task", "user_id", "task_no", "task_type", "label", "weight"
    )


def position_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's position index and time buckets, which a ranker uses to look up recency embeddings."""
    return slot_buckets(
        read_non_null_rows(spark, data_dir, "ratings"), TRAIN_CANDIDATES
    )


def pairwise_gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scale buckets of the time gaps within each user's model history, one row per position."""
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    return gap_buckets(
        recent_sequences(ratings, RATINGS.only("timestamps"), HISTORY_LENGTH + 1)
    )


def periodic_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each event's UTC hour of day and day of week as cyclical sine and cosine features."""
    hour = encode_cyclical_time("time_ms", HOUR_MS, 24)
    day = encode_cyclical_time("time_ms", DAY_MS, 7)
    columns = {
        "event_time": epoch_to_timestamp("time_ms", "ms"),
        "hour_index": hour.step,
        "day_index": day.step,
        "hour_cos": hour.cos,
        "hour_sin": hour.sin,
        "day_cos": day.cos,
        "day_sin": day.sin,
    }
    return read_table(spark, data_dir, "watch_log").select(
        "line_no", *alias_columns(columns)
    )


def normalize_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return L2-normalized and layer-normalized versions of each user's encoder output."""
    users = repartition_if_small(read_table(spark, data_dir, "user_vectors"))
    return users.select(
        "user_id",
        l2_normalize("embedding").alias("l2"),
        layer_normalize("embedding").alias("layer"),
    )


def sequence_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encoder input for each recent entry: its movie embedding plus position and time embeddings."""
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    movies = read_movie_vectors(spark, data_dir)
    entries = recent_entries(ratings, RATINGS, HISTORY_LENGTH)
    tensors = [read_tensor(spark, data_dir, name) for name in ("position", "time")]
    return embeddings.compose_position_time_vectors(
        entries, movies, *tensors, VECTOR_WIDTH, probe=ratings
    )


def add_user_context_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's vector to the movie embedding of every entry, for sequences of any length."""
    ratings = read_non_null_rows(spark, data_dir, "ratings")
    users = read_user_vectors(spark, data_dir)
    movies = read_movie_vectors(spark, data_dir)

    def embed(entries: DataFrame) -> DataFrame:
        with_vectors = embeddings.embedding_lookup(
            entries, movies, "movie_id", "vector", VECTOR_WIDTH, probe=ratings
        )
        return with_vectors.select("user_id", "position", "movie_id", "vector")

    numbered = SkewAwareGroups.of(ratings, "user_id").numbered(
        RATINGS.order, "position"
    )
    sequences = numbered.transform(
        embed, lambda skewed: embed(repartition_if_small(skewed, "user_id", "position"))
    )
    return embeddings.segment_add(sequences, users, "user_id", missing_as_zero=True)


def grouped_linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each user's vector by their occupation's weight matrix, returning results with and without bias."""
    occupations = read_table(spark, data_dir, "user_profiles").select(
        "user_id", "occupation"
    )
    users = repartition_if_small(read_user_vectors(spark, data_dir)).join(
        occupations, "user_id", "left"
    )
    layers = embeddings.linear_layers(
        read_tensor(spark, data_dir, "group_linear"), GROUP_OUTPUTS, "occupation"
    )
    scored = embeddings.segment_linear_score(users, layers, "occupation")
    return scored.select("user_id", "occupation", "products", "scores")
