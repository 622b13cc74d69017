"""Tests for saved model selection and the timestamps passed to encoders. All runs and records are synthetic."""

from __future__ import annotations

import math
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql.functions import array, element_at

from seqrec.jobs.encoding import encode_users, load_latest_next_item_model
from seqrec.jobs.evaluation import backtest_sequences
from seqrec.jobs.serving import serve_requests, refresh_recommendations
from seqrec.models.next_item import NextItemSettings
from seqrec.models.saved_network import TENSOR_SHAPES
from seqrec.plans import serving
from seqrec.plans.common_sql import SEQUENCE_RECORDS
from seqrec.plans.serving_sql import REQUEST_ENCODER_INPUTS
from seqrec.runtime import create_local_df
from seqrec.sources.files import write_json
from seqrec.sources.tables import SCHEMAS
from seqrec.sources.versions import VersionedFolder
from tests.comparison import collect_sorted_rows, run_sql

VECTOR_SCHEMA = "item_id bigint, vector array<double>"
RUN_SCHEMA = "run_id string, experiment string, status string, start_time bigint"


def silu(values):
    return values / (1 + np.exp(-values))


def reference_layer_norm(values):
    return (values - values.mean()) / math.sqrt(values.var() + 1e-6)


def unit(values):
    return values / max(np.linalg.norm(values), 1e-6)


class ReferenceNetwork:
    """NumPy reference implementation that applies checkpoint 8 one position at a time."""

    def __init__(self, data_dir: str):
        [checkpoint] = run_sql(
            "SELECT * FROM run_checkpoints WHERE checkpoint_id = 8", data_dir
        ).to_pylist()
        self.weights = {
            name: np.reshape(checkpoint[name], shape)
            for name, shape in TENSOR_SHAPES.items()
        }
        movies = run_sql("SELECT * FROM movie_vectors", data_dir).to_pylist()
        self.movies = {row["movie_id"]: np.array(row["embedding"]) for row in movies}

    def layer(self, layer_index: int, states: list, times: list[int]) -> list:
        weights = {name: tensor[layer_index] for name, tensor in self.weights.items()}
        u, v, q, k = zip(
            *(
                np.split(silu(weights["projection"] @ reference_layer_norm(state)), 4)
                for state in states
            )
        )

        def attention(i: int, j: int):
            bucket = min(
                128,
                math.floor(
                    math.log(max(abs([*times, 0][i + 1] - times[j]), 1)) / 0.301
                ),
            )
            return (
                v[j]
                * silu(
                    q[i] @ k[j]
                    + weights["distance_bias"][i - j]
                    + weights["gap_bias"][bucket]
                )
                / 211
            )

        gated = [
            u[i] * reference_layer_norm(sum(attention(i, j) for j in range(i + 1)))
            for i in range(len(states))
        ]
        return [
            state + weights["output"] @ x + weights["output_bias"]
            for state, x in zip(states, gated)
        ]

    def query(self, ids: list[int], times: list[int]) -> np.ndarray:
        inputs = zip(ids, self.weights["place"])
        states = [
            (math.sqrt(32) * self.movies.get(movie, 0) + pos_emb) * (movie != 0)
            for movie, pos_emb in inputs
        ]
        return unit(self.layer(1, self.layer(0, states, times), times)[-1])


def test_encodes_users_with_last_checkpoint_of_latest_run(either_spark, odd_dir):
    records = run_sql(
        f"WITH {SEQUENCE_RECORDS} SELECT user_id, ids, times FROM current_records ORDER BY 1",
        odd_dir,
    )
    rows = collect_sorted_rows(
        serving.encode_with_trained_network(either_spark, odd_dir)
    )
    network = ReferenceNetwork(odd_dir)
    for (user_id, run_id, vector), record in zip(
        rows, records.to_pylist(), strict=True
    ):
        assert (user_id, run_id, vector is None) == (
            record["user_id"],
            "newest",
            not record["ids"],
        )
        if vector:
            np.testing.assert_allclose(
                vector,
                network.query(record["ids"][-200:], record["times"][-200:]),
                atol=1e-9,
            )


def test_network_recommends_top_unseen_movies(spark, odd_dir):
    responses = {
        row[:2]: row.item_ids
        for row in serving.recommend_with_trained_network(spark, odd_dir).collect()
    }
    network = ReferenceNetwork(odd_dir)
    requests = run_sql(REQUEST_ENCODER_INPUTS, odd_dir).to_pylist()
    assert len(responses) == len(requests) and sum(map(bool, responses.values())) > 20
    for request in (request for request in requests if request["length"]):
        ids, times = (
            request[name][: request["length"]]
            for name in ("past_ids", "past_timestamps")
        )
        query, response = (
            network.query(ids, times),
            responses[request["path"], request["line_no"]],
        )
        ranked = sorted(
            (-round(query @ unit(v), 12), movie)
            for movie, v in network.movies.items()
            if movie not in ids
        )
        assert response == [movie for _, movie in ranked[: len(response)]]


def test_user_vectors_use_latest_finished_run(either_spark, tmp_path, output):
    for run_id, scale in (("old", 3.0), ("new", 6.0)):
        with VersionedFolder(either_spark, str(tmp_path / run_id)).new_version() as run:
            vectors = create_local_df(
                either_spark, [(1, [scale, 0.0]), (2, [0.0, scale])], VECTOR_SCHEMA
            )
            for name in ("step", "next"):
                vectors.write.parquet(f"{run.path}/model/{name}_vectors")
            write_json(
                either_spark,
                f"{run.path}/model/settings.json",
                asdict(NextItemSettings(decay=0.5)),
            )
    rows = [(1, 1, "1,2", "1,1", "0,1", 1.0), (2, 2, "9", "1", "0", 1.0)]
    records = create_local_df(either_spark, rows, SCHEMAS["sequence_records"])

    def encode_with_runs(*runs):
        model = load_latest_next_item_model(
            create_local_df(either_spark, runs, RUN_SCHEMA), str(tmp_path)
        )
        return collect_sorted_rows(encode_users(records, model, output).rows)

    old_run = ("old", "e", "FINISHED", 1)
    assert encode_with_runs(old_run, ("new", "e", "RUNNING", 2)) == [
        (1, "old", [1.0, 2.0]),
        (2, "old", None),
    ]
    assert encode_with_runs(old_run, ("new", "f", "FINISHED", 2)) == [
        (1, "new", [2.0, 4.0]),
        (2, "new", None),
    ]
    with pytest.raises(LookupError):
        encode_with_runs(("new", "e", "FAILED", 2))


def test_serving_jobs_pass_stored_timestamps_to_encoder(spark, tmp_path):
    def encode_last_timestamp(df, keys):
        return df.withColumn("vector", array(element_at("timestamps", -1) - 50.0))

    items = create_local_df(spark, [(1, [-1.0]), (2, [1.0])], VECTOR_SCHEMA)
    records = create_local_df(
        spark, [(1, 5, "8,9", "1,1", "60,70", 1.0)], SCHEMAS["sequence_records"]
    )
    requests = [
        ("a", 1, '{"user_id": 5}'),
        ("a", 2, '{"user_id": 5, "sequence": [8, 9]}'),
    ]
    lines = create_local_df(spark, requests, "path string, line_no bigint, line string")
    responses, _ = serve_requests(
        lines, records, items, str(tmp_path / "answers"), encode_last_timestamp
    )
    assert collect_sorted_rows(responses, "line_no", "item_ids") == [
        (1, [2, 1]),
        (2, [1, 2]),
    ]

    records.write.parquet(str(tmp_path / "records"))
    source = f"parquet://{tmp_path}/records"
    recommendations, _ = refresh_recommendations(
        spark, source, items, str(tmp_path), encoder=encode_last_timestamp
    )
    assert collect_sorted_rows(recommendations) == [(5, [2, 1], True)]

    ranks, run = backtest_sequences(
        records.replace("8,9", "8,1"),
        items,
        str(tmp_path / "backtest"),
        encode_last_timestamp,
    )
    assert collect_sorted_rows(ranks) == [(5, 1, [8, 0], 1, 2)] and (
        run.report["hr@1"],
        run.report["mrr"],
    ) == (0, 0.5)
