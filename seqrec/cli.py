"""Run a query or a job from the command line: ``python -m seqrec --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seqrec import plans
from seqrec.functions.randomness import DEFAULT_SEED
from seqrec.jobs.datasets import DATASETS, PERIOD_DATASETS, prepare_dataset
from seqrec.jobs.expansion import fractal_expand
from seqrec.jobs.periods import write_period_dataset
from seqrec.jobs.serving import BATCH_TOP_K, REQUEST_SPLITS, refresh_recommendations
from seqrec.jobs.training import MODELS, train_model
from seqrec.operators.expansion import BLOCK_RATE, ELEMENT_RATE
from seqrec.operators.sequences import drop_null_rows
from seqrec.session import build_session
from seqrec.sources.tables import SCHEMAS
from seqrec.sources.versions import JobResult


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the modules in :mod:`seqrec.plans`, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    result_df = get_named_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _prepare(
    spark: SparkSession, dataset: str, folder: str, output: str, **options
) -> JobResult:
    return prepare_dataset(spark, dataset, folder, output, **options)


def _expand(spark: SparkSession, ratings: str, **options) -> JobResult:
    return fractal_expand(
        drop_null_rows(spark.read.schema(SCHEMAS["ratings"]).parquet(ratings)),
        **options,
    )


def _generate(
    spark: SparkSession,
    dataset: str,
    output: str,
    users: int | None,
    shards: int | None,
) -> JobResult:
    default_num_users, settings = PERIOD_DATASETS[dataset]
    return write_period_dataset(
        spark.range(users or default_num_users).toDF("user_id"),
        output,
        settings,
        shards,
    )


def _recommend(spark: SparkSession, vectors: str, **options) -> JobResult:
    item_vectors = (
        spark.read.schema(SCHEMAS["movie_vectors"])
        .parquet(vectors)
        .toDF("item_id", "vector")
    )
    return refresh_recommendations(spark, item_vectors=item_vectors, **options)


def _train(spark: SparkSession, model: str, data_dir: str, output: str) -> JobResult:
    return train_model(spark, model, data_dir, output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seqrec", description="Sequential-recommendation data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable | None, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("list", None, "List the ready-made queries.")

    add = add_command("query", _query, "Run a ready-made query on a folder of tables.")
    add("name", choices=get_named_queries(), metavar="name")
    add("data_dir")
    add(
        "--output",
        help="a new Parquet folder for the result; without it the first rows are shown",
    )

    add = add_command("prepare", _prepare, "Turn a raw data set into user sequences.")
    add("dataset", choices=DATASETS)
    add("folder")
    add("output")
    add(
        "--expected-items",
        type=int,
        default=argparse.SUPPRESS,
        help="for ratings and reviews: their item count",
    )

    add = add_command(
        "expand", _expand, "Grow a Parquet rating log into a far larger look-alike."
    )
    add("ratings")
    add("output")
    add("--rows", type=int, default=16, help="the factor for users")
    add("--columns", type=int, default=32, help="the factor for items")
    add("--element-rate", type=float, default=ELEMENT_RATE)
    add("--block-rate", type=float, default=BLOCK_RATE)
    add("--seed", type=int, default=DEFAULT_SEED)

    add = add_command(
        "generate",
        _generate,
        "Generate a synthetic data set of per-period histories and candidates.",
    )
    add("dataset", choices=PERIOD_DATASETS)
    add("output")
    add("--users", type=int)
    add("--shards", type=int)

    add = add_command(
        "train",
        _train,
        "Train a model on a folder of tables, resuming if the output has checkpoints.",
    )
    add("model", choices=MODELS)
    add("data_dir")
    add("output")

    add = add_command(
        "recommend", _recommend, "Refresh every user's stored recommendations."
    )
    add(
        "--source",
        required=True,
        help="sequence records: parquet://PATH, json://PATH or jdbc:URL#TABLE",
    )
    add("--vectors", required=True, help="a Parquet table of movie_id and embedding")
    add("--target", required=True)
    add("--store-uri", help="where to write the lists back, if not under the target")
    add("--top-k", type=int, default=BATCH_TOP_K)
    add("--user-limit", type=int)
    add("--splits", type=int, default=REQUEST_SPLITS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    if handler is None:
        for name, query in sorted(get_named_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    elif result := handler(build_session(), **options):
        print(
            json.dumps({"path": result.version.path, **result.version.report}, indent=2)
        )
