"""Detect license notices anywhere in a text, using only DataFrame functions.

Each template is split into short pieces, and each text into sliding windows that overlap by the piece length,
so every piece of a notice is fully contained in some window. Windows and pieces that collide in a MinHash band
become candidates, which are verified by exact shingle containment in the words around the window.

Candidate generation runs as a single codegen stage against the broadcast templates; texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from seqrec.functions.columns import struct_of
from seqrec.functions.randomness import DEFAULT_SEED, make_rng
from seqrec.llm.corpus import (
    join_by_key,
    select_id_and_text,
    get_num_partitions,
    row_key,
)
from seqrec.llm.license_notices import LICENSE_NOTICES
from seqrec.runtime import with_columns_no_inline, create_local_df, repartition_if_small

# Upper bound on template pieces times bands, since the template band keys are broadcast.
MAX_BAND_KEYS = 4_000_000
_MATCH_BYTES = 80


@dataclass(frozen=True)
class LSHConfig:
    """MinHash LSH parameters. Sizes are in shingles, which are n-grams of ``shingle_words`` words.

    A one-line notice covers only a small part of a window, and single-row bands suit such low similarities.
    If all templates are long, larger windows and more rows per band give fewer false positives.
    """

    shingle_words: int = 3
    window: int = 8
    piece: int = 4
    rows: int = 1
    miss_chance: float = 1e-4
    seed: int = DEFAULT_SEED

    def bands(self, piece_sizes: set[int], containment: float) -> int:
        """Return the number of bands needed to keep the false negative rate within ``miss_chance``.

        If a notice reaches ``containment``, so does at least one of its pieces, which gives a lower bound on
        the Jaccard similarity of that piece and its window.
        """
        min_overlaps = {size: math.ceil(containment * size) for size in piece_sizes}
        similarity = min(
            overlap / (self.window + size - overlap)
            for size, overlap in min_overlaps.items()
        )
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-min(similarity**self.rows, 0.99))
        )

    def keyed(self, hashed_df: DataFrame, num_bands: int) -> DataFrame:
        """Explode to one row per band, with a ``band_key`` computed from the shingle hashes ``h0``, ``h1``, etc."""
        salts = make_rng(self.seed).integers(1 << 62, size=num_bands).tolist()
        min_hashes = [
            least(
                *[
                    xxhash64(col(f"h{i}").bitwiseXOR(col("salt") + row))
                    for i in range(self.window)
                ]
            )
            for row in range(self.rows)
        ]
        return hashed_df.withColumn("salt", explode(lit(salts))).withColumn(
            "band_key", xxhash64(*min_hashes)
        )


def _normalized_words(text_col: str) -> Column:
    """Extract lowercase alphanumeric tokens, so that matching ignores punctuation and comment markers."""
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    config: LSHConfig,
    containment: float,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the templates with their shingles, the band keys of their pieces, and the number of bands."""
    texts = create_local_df(spark, templates, "license string, text string")
    n = config.shingle_words
    tokenized = texts.select("license", _normalized_words("text")).collect()
    if not tokenized or any(len(words) < n for _, words in tokenized):
        raise ValueError(f"Give one or more templates of at least {n} words each")
    template_rows, pieces, piece_sizes = [], [], set()
    for template_id, (name, words) in enumerate(tokenized):
        shingles = [words[i : i + n] for i in range(len(words) - n + 1)]
        template_rows.append(
            (template_id, name, sorted({" ".join(shingle) for shingle in shingles}))
        )
        num_pieces = get_num_partitions(len(shingles), config.piece)
        for start, end in pairwise(
            len(shingles) * i // num_pieces for i in range(num_pieces + 1)
        ):
            piece_sizes.add(end - start)
            pieces.append(
                (
                    template_id,
                    len(words),
                    (shingles[start:end] * config.window)[: config.window],
                )
            )

    bands = config.bands(piece_sizes, containment)
    if len(pieces) * bands > MAX_BAND_KEYS:
        raise ValueError(
            f"{len(pieces)} template pieces in {bands} bands exceed {MAX_BAND_KEYS} keys"
        )
    hashes = {f"h{i}": xxhash64(col("piece")[i]) for i in range(config.window)}
    hashed_df = create_local_df(
        spark, pieces, "template int, span int, piece array<array<string>>"
    ).withColumns(hashes)
    band_keys = config.keyed(hashed_df, bands).select("band_key", "template", "span")
    return (
        create_local_df(
            spark, template_rows, "template int, license string, shingles array<string>"
        ),
        band_keys,
        bands,
    )


def _find_candidates(
    texts: DataFrame, template_keys: DataFrame, config: LSHConfig, num_bands: int
) -> DataFrame:
    """Return the ``context`` words, starting at index ``first``, around each window that collides with a template."""
    words, n = col("words"), config.shingle_words
    tokenized = with_columns_no_inline(
        texts, key=row_key(), words=_normalized_words("text")
    ).filter(F.size(words) >= n)
    starts = sequence(lit(0), F.size(words) - n, lit(config.window - config.piece + 1))
    windows = tokenized.select("key", words, explode(starts).alias("at"))
    window_words = [get(words, col("at") + i) for i in range(config.window + n - 1)]
    hashes = {f"h{i}": xxhash64(*window_words[i : i + n]) for i in range(config.window)}
    hits = config.keyed(with_columns_no_inline(windows, **hashes), num_bands).join(
        broadcast(template_keys), "band_key"
    )
    context_start = greatest(col("at") - col("span"), lit(0))
    context = array_join(
        F.slice(words, context_start + 1, 2 * col("span") + config.window + n), " "
    )
    return hits.select(
        "key",
        "template",
        "span",
        context_start.alias("first"),
        context.alias("context"),
    ).distinct()


def _verified(
    candidates: DataFrame, templates: DataFrame, n: int, containment: float
) -> DataFrame:
    """Verify exact containment and return the best ``match`` per row and template. Better matches sort higher."""
    tokenized = with_columns_no_inline(
        candidates.join(broadcast(templates), "template"), words=split("context", " ")
    )
    shingles = transform(
        "words", lambda _, i: array_join(F.slice("words", i + 1, n), " ")
    )
    shingled = with_columns_no_inline(tokenized, found=shingles)
    positions = array_compact(
        transform(
            "found", lambda shingle, i: when(array_contains("shingles", shingle), i)
        )
    )
    verified = with_columns_no_inline(
        shingled,
        share=F.size(array_intersect("shingles", "found")) / F.size("shingles"),
        places=positions,
    ).filter(col("share") >= containment)
    midpoint = col("first") + get("places", shiftright(F.size("places"), 1)) + n // 2
    match = struct_of(
        containment="share",
        span="span",
        earliness=-midpoint,
        license="license",
        word=midpoint,
    )
    return verified.groupBy("key", "template").agg(F.max(match).alias("match"))


def _drop_nested_matches(ranked: Column) -> Column:
    """Drop matches nested in a higher-ranked match, e.g. version 2 of a license matching a version 3 notice."""

    def is_not_nested(match: Column, index: Column) -> Column:
        return ~exists(
            F.slice(ranked, 1, index),
            lambda better: 2 * F.abs(better.word - match.word) <= better.span,
        )

    filtered = F.filter(ranked, is_not_nested)
    return transform(
        filtered,
        lambda m: struct_of(license=m.license, containment=m.containment, word=m.word),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    containment: float = 0.8,
    config: LSHConfig = LSHConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``matches`` (best first), and the top match's ``license`` and ``containment``.

    ``templates`` holds (license name, text) pairs. A template matches when at least a ``containment`` fraction of
    its distinct shingles occur close together; ``word`` is the midpoint of its best occurrence. Ties are broken
    by longer template, then by earlier position.

    Null or empty texts have no matches and a null license; long texts are scanned in full. Rows with null or
    duplicate ids are matched on their own text. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    templates_df, band_keys, num_bands = _build_template_tables(
        docs.sparkSession, templates, config, containment
    )
    texts = select_id_and_text(docs)
    best_matches = _verified(
        _find_candidates(repartition_if_small(texts), band_keys, config, num_bands),
        templates_df,
        config.shingle_words,
        containment,
    )
    ranked = best_matches.groupBy("key").agg(
        sort_array(collect_list("match"), asc=False).alias("ranked")
    )
    doc_matches = ranked.select(
        "key", _drop_nested_matches(col("ranked")).alias("matches")
    )
    top_match = get("matches", 0)
    return join_by_key(
        texts, row_key(), doc_matches, "left", F.size("matches") * _MATCH_BYTES
    ).select(
        "doc_id",
        top_match.license.alias("license"),
        top_match.containment.alias("containment"),
        coalesce("matches", array()).alias("matches"),
    )
