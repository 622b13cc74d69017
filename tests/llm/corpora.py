"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from seqrec.llm.corpus import SCHEMAS
from seqrec.llm.tokenization import get_tokenizer_path
from seqrec.runtime import create_local_df
from seqrec.sources.tables import table_path

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key Key_ row size start first words shard copies locator digest score spans runs matches set_id group count "
    "lot origin label _salt column_0 target taken host path rule verdict vector width tile"
).split() + ["with.dot"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, very long text, unusual whitespace, duplicate rows and IDs, and extreme IDs."""
    shared_words = make_random_words(901, 70)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, text_of(make_random_words(900, 30_000), shared_words)),
        (904, "Grüße\u00a0aus\u2003Köln 你好 世界 \U0001f600 nul\x00byte \x1c ÉCOLE"),
        (905, text_of(shared_words)),
        (905, text_of(shared_words)),
        (906, "\n".join(shared_words) + "\n"),
        (906, text_of(make_random_words(902, 60))),
        (None, text_of(shared_words)),
        (None, None),
        (-(2**63), "x" * 5000),
        (2**63 - 1, "x" * 5000),
    ]


def documents(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def get_shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def brute_force_components(
    rows: Sequence[Document], percent: int = 75, n: int = 5
) -> list[tuple]:
    shingle_sets = [get_shingles(text, n) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for i, j in combinations(
        [
            i
            for i, (doc_id, _) in enumerate(rows)
            if doc_id is not None and shingle_sets[i]
        ],
        2,
    ):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            100 * overlap
            >= percent * (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
            and components[i] is not components[j]
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return [
        (doc_id, len(shingle_sets[i]), min(rows[j][0] for j in components[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(name: str, text: str | None, eos_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
