"""Load the model from the latest finished training run and use it to write a query embedding for each user."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit

from seqrec.models.next_item import NextItemModel
from seqrec.models.saved_network import network_encoder
from seqrec.operators.embeddings import Encoder
from seqrec.operators.recommendations import latest_finished_run
from seqrec.operators.vector_table import VectorTable
from seqrec.runtime import store
from seqrec.sources.records import get_latest_histories
from seqrec.sources.versions import JobResult, VersionedFolder


class RunModel(NamedTuple):
    """Serving artifacts of a training run: the history encoder, item vectors and scorer name."""

    run_id: str
    encoder: Encoder
    items: DataFrame
    scorer: str


def get_latest_finished_run_id(runs: DataFrame, experiment: str | None = None) -> str:
    """Return the ID of the latest finished run in ``experiment``, or across all experiments if it is None."""
    candidate_runs = (
        runs if experiment is None else runs.filter(col("experiment") == experiment)
    )
    latest_run = (
        latest_finished_run(candidate_runs)
        .filter(isnull("error"))
        .orderBy(desc("start_time"), "run_id")
        .first()
    )
    if latest_run is None:
        raise LookupError(
            "No finished run" + (f" in experiment {experiment!r}" if experiment else "")
        )
    return latest_run["run_id"]


def load_latest_checkpoint(
    runs: DataFrame,
    checkpoints: DataFrame,
    item_vectors: DataFrame,
    experiment: str | None = None,
) -> RunModel:
    """Load the last checkpoint of the latest finished run that has checkpoints."""
    run_id = get_latest_finished_run_id(
        runs.join(checkpoints.select("run_id").distinct(), "run_id"), experiment
    )
    checkpoint = (
        checkpoints.filter(col("run_id") == run_id)
        .orderBy(desc("checkpoint_id"))
        .first()
    )
    return RunModel(
        run_id,
        network_encoder(checkpoint.asDict(), VectorTable(item_vectors)),
        item_vectors,
        "unit_item",
    )


def load_latest_next_item_model(
    runs: DataFrame, models_dir: str, experiment: str | None = None
) -> RunModel:
    """Load the latest finished run's next-item model from ``<models_dir>/<run_id>``."""
    spark = runs.sparkSession
    run_id = get_latest_finished_run_id(runs, experiment)
    model = NextItemModel(
        spark,
        f"{VersionedFolder(spark, f'{models_dir}/{run_id}').current().path}/model",
    )
    return RunModel(run_id, model.encode, model.items.rows, "dot")


def encode_users(records: DataFrame, model: RunModel, output: str) -> JobResult:
    """Encode each user's latest record and write its ``embedding``, which is null if the model can't encode it."""
    embeddings = model.encoder(get_latest_histories(records), ["user_id"]).select(
        "user_id", lit(model.run_id).alias("run_id"), col("vector").alias("embedding")
    )
    with VersionedFolder(records.sparkSession, output).new_version() as run:
        embeddings = store(embeddings, run.path)
        run.report["run_id"] = model.run_id
    return JobResult(embeddings, run)
