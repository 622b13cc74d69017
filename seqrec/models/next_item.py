"""A next-item retrieval model that factorizes the movie-to-movie transition matrix.

Spark counts the transitions in each user's full history and computes the leading singular vectors
of the normalized counts. Each movie gets two embeddings: a context (step) vector and a next-item vector.
A history's query vector is the recency-weighted mean of its context vectors.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    signum,
    size,
    sqrt,
    transform,
)

from seqrec.functions.arrays import jagged_to_dense
from seqrec.functions.columns import trunc_div
from seqrec.functions.randomness import DEFAULT_SEED
from seqrec.operators.embeddings import mean_encoder
from seqrec.operators.groups import SkewAwareGroups, lookup_join
from seqrec.operators.linear_algebra import sparse_product
from seqrec.operators.ordering import number_rows
from seqrec.operators.ranking_metrics import ndcg, target_rank
from seqrec.operators.retrieval import top_k
from seqrec.operators.samples import evaluation_histories
from seqrec.operators.sequences import RATINGS, SEGMENT_LENGTH
from seqrec.operators.spectrum import leading_spectrum
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import run_concurrently, materialize, store
from seqrec.sources.files import read_json, write_json
from seqrec.sources.versions import JobResult, VersionedFolder

_VECTOR_SCHEMA = "item_id bigint, vector array<double>"


@dataclass(frozen=True)
class NextItemSettings:
    """Model hyperparameters. ``reach`` is the lookahead window size; ``smoothing`` downweights rare movies."""

    width: int = 64
    reach: int = 3
    decay: float = 0.7
    smoothing: float = 5.0
    tolerance: float = 1e-3
    seed: int = DEFAULT_SEED


def training_entries(ratings: DataFrame) -> DataFrame:
    """Return ``user_id``, ``position`` and ``movie_id`` for each entry, holding out each user's last entry."""
    user_groups = SkewAwareGroups.of(
        ratings.select("user_id", *RATINGS.order), "user_id"
    )
    entries = user_groups.numbered(RATINGS.order, "position", length=count("*")).rows()
    return entries.filter(col("position") < col("length") - 1).select(
        "user_id", "position", "movie_id"
    )


def transition_counts(
    entries: DataFrame, lookahead: int, segment_length: int = SEGMENT_LENGTH
) -> DataFrame:
    """Sum the transition ``weight`` for each pair of ``earlier`` and ``later`` movies.

    Weights decrease with distance, from ``lookahead`` for adjacent entries down to 1. Histories are partitioned
    into segments, each overlapping the start of the next so that no pair is lost at a boundary.
    """
    own_segment, first_segment = (
        trunc_div(greatest(col("position") - lag, lit(0)), segment_length)
        for lag in (0, lookahead)
    )
    segment_window = Window.partitionBy("user_id", "segment").orderBy("position")
    next_ids = array(
        *[
            lead("movie_id", offset + 1).over(segment_window)
            for offset in range(lookahead)
        ]
    )
    segmented = entries.withColumn(
        "segment", explode(sequence(first_segment, own_segment))
    ).withColumn("following", next_ids)
    pairs = segmented.filter(col("segment") == own_segment).select(
        col("movie_id").alias("earlier"),
        posexplode("following").alias("skipped", "later"),
    )
    weight = F.sum(lookahead - col("skipped")).alias("weight")
    return pairs.filter(isnotnull("later")).groupBy("earlier", "later").agg(weight)


def fit_next_item_model(
    entries: DataFrame, movies: DataFrame, path: str, settings: NextItemSettings
) -> None:
    """Fit both embeddings for every catalog movie from :func:`training_entries`, and save them with the settings."""
    spark, entries = entries.sparkSession, materialize(entries, "entries")
    counts = entries.groupBy("movie_id").count()
    scale = sqrt(coalesce("count", lit(0)) + settings.smoothing).alias("scale")
    (catalog, catalog_size), transitions = run_concurrently(
        spark,
        lambda: number_rows(
            movies.join(counts, "movie_id", "left").select("movie_id", scale),
            ["movie_id"],
            "code",
        ),
        lambda: materialize(transition_counts(entries, settings.reach), "transitions"),
    )
    if not catalog_size:
        raise ValueError("The catalog is empty")
    matrix = lookup_join(
        transitions, catalog.toDF("earlier", "row_scale", "row_no"), "earlier", "inner"
    )
    matrix = lookup_join(
        matrix, catalog.toDF("later", "column_scale", "col_no"), "later", "inner"
    )
    matrix = matrix.select(
        "row_no",
        "col_no",
        (col("weight") / col("row_scale") / col("column_scale")).alias("value"),
    )
    embedding_dim = min(settings.width, catalog_size)
    right_vectors = leading_spectrum(
        matrix, catalog_size, embedding_dim, settings.tolerance, settings.seed
    ).right

    def save_embeddings(vectors: DataFrame, power: int, name: str) -> None:
        rescaled = transform("vector", lambda x: x * F.pow("scale", power)).alias(
            "vector"
        )
        movie_vectors = catalog.join(
            vectors.withColumnRenamed("item_id", "code"), "code"
        )
        movie_vectors.select(col("movie_id").alias("item_id"), rescaled).write.parquet(
            f"{path}/{name}"
        )

    run_concurrently(
        spark,
        lambda: save_embeddings(
            sparse_product(matrix, right_vectors, embedding_dim), -1, "step_vectors"
        ),
        lambda: save_embeddings(right_vectors, 1, "next_vectors"),
    )
    write_json(spark, f"{path}/settings.json", asdict(settings))


class NextItemModel:
    """A saved model. ``encode`` builds query vectors, which are scored against ``items`` by dot product."""

    def __init__(self, spark: SparkSession, path: str):
        self.settings = NextItemSettings(**read_json(spark, f"{path}/settings.json"))
        context_vectors, self.items = (
            VectorTable(
                spark.read.schema(_VECTOR_SCHEMA).parquet(f"{path}/{name}_vectors")
            )
            for name in ("step", "next")
        )
        self.encode = mean_encoder(context_vectors, self.settings.decay)


def recommend_next_items(
    histories: DataFrame, model: NextItemModel, k: int
) -> DataFrame:
    """Replace each user's ``item_ids`` with the top-k recommended movies, excluding those already in the history."""
    encoded = model.encode(
        histories.withColumnRenamed("item_ids", "history"), ["user_id"]
    )
    corpus = model.items
    # Cold start: for histories with no known movie, query along the first component, which ranks by popularity.
    popularity_sign = signum(corpus.rows.agg(F.sum(col("vector")[0])).scalar())
    query_vector = coalesce(
        "vector", jagged_to_dense(array(popularity_sign), corpus.width)
    )
    queries = encoded.withColumn("vector", query_vector).withColumnRenamed(
        "history", "exclude"
    )
    return top_k(queries, corpus, k).drop("scores")


def train_next_item_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: NextItemSettings = NextItemSettings(),
    k: int = 10,
) -> JobResult:
    """Train with each user's last entry held out, recommend from the saved model, and report hit rate and NDCG at k."""
    spark = ratings.sparkSession
    eval_set = (
        evaluation_histories(ratings)
        .filter(size("item_ids") > 0)
        .select("user_id", "target_id", "item_ids")
    )
    with VersionedFolder(spark, output).new_version() as run:
        histories, _ = run_concurrently(
            spark,
            lambda: materialize(eval_set, "histories"),
            lambda: fit_next_item_model(
                training_entries(ratings), movies, f"{run.path}/model", settings
            ),
        )
        recs = recommend_next_items(
            histories, NextItemModel(spark, f"{run.path}/model"), k
        )
        recs = store(
            recs.withColumn("hit", array_contains("item_ids", col("target_id"))),
            f"{run.path}/recommendations",
        )
        user_count, hit_rate, mean_ndcg = recs.agg(
            count("*"),
            avg(col("hit").cast("double")),
            avg(ndcg(target_rank("item_ids", "target_id"), k)),
        ).first()
        run.report.update(
            {"users": user_count, f"hr@{k}": hit_rate, f"ndcg@{k}": mean_ndcg}
        )
    return JobResult(recs, run)
