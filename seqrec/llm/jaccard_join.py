"""Group near duplicates using an exact Jaccard join with adaptive prefix filtering (Wang, Li and Feng 2012).

Shingles are sorted by ascending frequency. Two sets with an overlap of at least a then share at least m of
their first ``size - a + m`` shingles. The value of m is chosen per set from its posting list lengths: a
longer prefix joins more postings but leaves fewer candidates to verify.

Three optimizations keep the join near linear without losing recall:

* Identical shingle sets are deduplicated up front.
* A set whose 1-prefix (m = 1) contains only shingles unique to that set can't match another. A packed
  count of shared shingles prunes these sets before the rest are exploded into rows.
* Postings are aggregated per group of already connected sets, so no pairs are generated within a group.
  Long posting lists are first shortened by comparing each group with one leader; a final pass then verifies
  all candidate pairs between different groups.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    exists,
    explode,
    expr,
    getbit,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seqrec.functions.columns import (
    ColumnLike,
    as_column,
    alias_columns,
    trunc_div,
    struct_of,
)
from seqrec.llm.components import connected_components
from seqrec.llm.corpus import (
    join_by_key,
    select_id_and_text,
    low_disk_usage_conf,
    lookup,
    row_key,
)
from seqrec.llm.shingles import (
    count_shared_shingles,
    compute_set_digests,
    build_shingle_sets_df,
)
from seqrec.runtime import materialize, materialize_measured

MAX_MATCHES = 8
# Approximate cost of joining one posting, measured in shingle comparisons.
_POSTING_COST = 16
# Posting lists with more groups than this are shortened by leader passes before full candidate generation.
_CROWDED_LIST = 32
# Target number of shingles per tile when verifying a group.
_TILE_SHINGLES = 50_000


def _ceil_fraction(size: ColumnLike, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` in integer arithmetic to avoid floating-point error."""
    return trunc_div(
        as_column(size) * share.numerator + (share.denominator - 1), share.denominator
    )


def _min_overlap(
    size: ColumnLike, other_size: ColumnLike, threshold: Fraction
) -> Column:
    return _ceil_fraction(
        as_column(size) + as_column(other_size), threshold / (1 + threshold)
    )


def order_shingles_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sort each set's ``shingles`` by ascending document frequency.

    Shingles unique to one set sort first and can't match, so they are dropped. ``prefix`` is the remaining
    length of the 1-prefix, and ``short_prefix`` that of the shorter prefix needed to match larger sets.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    doc_frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    shared = lookup(postings, doc_frequencies, "shingle", "inner").groupBy(
        "set_id", "size"
    )
    shared = shared.agg(collect_list(struct("holders", "shingle")).alias("shared"))
    ratios = {"prefix": threshold, "short_prefix": 2 * threshold / (1 + threshold)}
    prefixes = {
        name: (F.size("shared") - _ceil_fraction("size", ratio) + 1).cast("int")
        for name, ratio in ratios.items()
    }
    ranked = shared.select(
        "set_id",
        "size",
        *alias_columns(prefixes),
        sort_array("shared")["shingle"].alias("shingles"),
    )
    return ranked.filter(col("prefix") > 0)


def _build_postings(members: DataFrame, prefix: str, threshold: Fraction) -> DataFrame:
    """Return one row per shingle in the given prefix, extended to its maximum length.

    ``level`` is the smallest match count whose prefix includes the shingle. ``rest`` counts the shingles from
    this position onward, and ``partner`` is the largest set size for which that overlap is sufficient.
    """
    exploded = posexplode(
        F.slice("shingles", 1, col(prefix) + (MAX_MATCHES - 1))
    ).alias("place", "shingle")
    postings = (
        members.filter(col(prefix) > 0)
        .withColumn("shared", F.size("shingles"))
        .select("*", exploded)
    )
    suffix_length = (col("shared") - col("place")).cast("bigint")
    derived_columns = {
        "level": greatest(col("place") - col(prefix) + 2, lit(1)),
        "rest": suffix_length,
        "partner": _ceil_fraction(suffix_length, 1 + 1 / threshold) - col("size"),
    }
    return postings.select(
        "set_id", "group", "size", "shingle", *alias_columns(derived_columns)
    )


def build_delta_index(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Index the short prefixes with one posting per ``shingle`` and group ``b``, valid for any match count."""
    postings = _build_postings(members, "short_prefix", threshold).groupBy(
        "shingle", col("group").alias("b")
    )
    return postings.agg(
        *alias_columns(
            {
                "level": F.min("level"),
                "b_size": F.min("size"),
                "b_partner": F.max("partner"),
            }
        )
    )


def select_adaptive_prefixes(
    members: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Select the lowest-cost number of ``matches`` for each set, along with that prefix's ``postings``.

    A prefix that joins p postings from other groups yields at most p / m candidates, each costing the set's size.
    A posting list is probed only if the shingle passes the positional filter for the smallest set in that list.
    """
    match_counts = range(1, MAX_MATCHES + 1)
    level = col("level")
    size = col("size")
    list_stats = index.groupBy("shingle").agg(
        array(*[count_if(level <= m) for m in match_counts]).alias("lengths"),
        bit_or(expr("1 << level")).alias("levels"),
        F.min("b_size").alias("smallest"),
    )
    effective_level = greatest(
        level, _min_overlap(size, "smallest", threshold) - col("rest") + 1
    )

    def estimate_cost(m: int) -> Column:
        hits = F.sum(
            when(level <= m, greatest(col("lengths")[m - 1] - 1, lit(0))).otherwise(0)
        )
        return when(
            _ceil_fraction(size, threshold) >= m,
            struct_of(cost=hits * (_POSTING_COST + size / m), matches=m),
        )

    prefixes = (
        lookup(
            _build_postings(members, "prefix", threshold),
            list_stats,
            "shingle",
            "inner",
        )
        .withColumn("level", effective_level)
        .filter(level <= MAX_MATCHES)
        .groupBy("set_id", "group", "size")
        .agg(
            least(*map(estimate_cost, match_counts))["matches"].alias("matches"),
            collect_list(
                struct("shingle", "level", "partner", "lengths", "levels")
            ).alias("postings"),
        )
    )
    return prefixes.withColumn(
        "postings",
        F.filter("postings", lambda posting: posting["level"] <= col("matches")),
    )


def _build_probes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefix postings by ``shingle`` and group ``a``. ``meets`` is the probed posting list's length."""
    postings = prefixes.select(
        col("group").alias("a"), "size", "matches", inline("postings")
    )
    aggregations = {
        "fewest": F.min("matches"),
        "most": F.max("matches"),
        "a_size": F.min("size"),
        "a_largest": F.max("size"),
        "a_partner": F.max("partner"),
        "meets": F.max(element_at("lengths", col("matches"))),
    }
    return postings.groupBy("shingle", "levels", "a").agg(*alias_columns(aggregations))


def _find_leader_candidates(
    probes: DataFrame, index: DataFrame, iteration: int
) -> DataFrame:
    """Pair each group with the most frequent leader of the long posting lists it probes, given enough matches.

    The first iteration picks central sets (those with the fewest rarer shingles); later ones pick pseudorandomly.
    """
    priority = (
        xxhash64("b", lit(iteration))
        if iteration
        else struct(col("b_partner") / col("b_size"), "b")
    )
    leaders = index.groupBy("shingle").agg(
        max_by("b", priority).alias("b"), F.count("*").alias("meets")
    )
    is_long_list = col("meets") > _CROWDED_LIST
    matches = lookup(
        probes.filter(is_long_list),
        leaders.filter(is_long_list).drop("meets"),
        "shingle",
        "inner",
    )
    return (
        _filter_by_min_matches(matches)
        .groupBy("a")
        .agg(max_by("b", struct("matched", "b")).alias("b"))
    )


def _find_all_candidates(
    probes: DataFrame, index: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all group pairs in which a set may pass the prefix and positional filters against a smaller set."""
    size_slack = _ceil_fraction((col("most") - 1).cast("bigint"), 1 + 1 / threshold)
    within_size_bounds = (
        (struct_of(size="b_size", group="b") < struct_of(size="a_largest", group="a"))
        & (col("b_size") <= col("a_partner") + size_slack)
        & (col("a_size") <= col("b_partner") + size_slack)
    )
    probe_levels = F.filter(
        sequence(lit(1), "most"), lambda level: getbit("levels", level) == 1
    )
    level_probes = probes.withColumn("level", explode(probe_levels))
    return _filter_by_min_matches(
        lookup(level_probes, index, ["shingle", "level"], "inner").filter(
            within_size_bounds
        )
    )


def _filter_by_min_matches(matches: DataFrame) -> DataFrame:
    pairs = matches.filter(col("a") != col("b")).groupBy("a", "b")
    return pairs.agg(
        F.count("*").alias("matched"), F.min("fewest").alias("fewest")
    ).filter("matched >= fewest")


def _meets_jaccard_threshold(
    shingle_set: Column, other: Column, threshold: Fraction
) -> Column:
    min_overlap = _min_overlap(shingle_set["size"], other["size"], threshold)
    shingles = shingle_set["shingles"], other["shingles"]
    return (least(*map(F.size, shingles)) >= min_overlap) & (
        F.size(array_intersect(*shingles)) >= min_overlap
    )


def _tile_pairs(candidates: DataFrame, tiling: DataFrame) -> DataFrame:
    enriched = candidates = materialize(candidates.select("a", "b"), "candidates")
    group_stats = tiling.select("group", struct("weight", "group", "tiles"))
    for side in "ab":
        enriched = lookup(
            enriched,
            group_stats.toDF(side, f"of_{side}"),
            side,
            "inner",
            probe=candidates,
        )
    # Join the smaller group first so that it is the side that gets replicated and shuffled.
    pairs = enriched.select(
        least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b")
    ).distinct()
    for side in "ab":
        tile_ids = explode(sequence(lit(0), col(f"{side}.tiles") - 1))
        pairs = pairs.withColumn(f"tile_{side}", tile_ids).withColumn(
            side, col(f"{side}.group")
        )
    return pairs


def _verified(
    candidates: DataFrame, sets: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate group pairs in which at least one pair of sets meets the Jaccard threshold.

    Both groups are split into bounded-size tiles, and each tile comparison short-circuits on the first match.
    """
    weight = F.sum("size")
    tiling = groups.groupBy("group").agg(
        weight.alias("weight"), ceil(weight / _TILE_SHINGLES).alias("tiles")
    )
    tiling = materialize(tiling, "tiling")
    pairs = materialize(_tile_pairs(candidates, tiling), "tile-pairs")
    candidate_groups = tiling.join(
        pairs.select(explode(array("a", "b")).alias("group")).distinct(), "group"
    )
    tile_id = pmod(xxhash64("set_id"), "tiles").alias("tile")
    members = sets.join(
        lookup(groups, candidate_groups, "group", "inner").select(
            "set_id", "group", tile_id
        ),
        "set_id",
    )
    tiles = members.groupBy("group", "tile").agg(
        collect_list(struct("size", "shingles")).alias("sets")
    )
    tiles = materialize(tiles, "tiles")
    pairs_with_sets = pairs
    for side in "ab":
        join_keys = [side, f"tile_{side}"]
        pairs_with_sets = lookup(
            pairs_with_sets,
            tiles.toDF(*join_keys, f"sets_{side}"),
            join_keys,
            "inner",
            probe=pairs,
        )
    has_match = exists(
        "sets_a",
        lambda a: exists("sets_b", lambda b: _meets_jaccard_threshold(a, b, threshold)),
    )
    return pairs_with_sets.filter(has_match).select("a", "b").distinct()


def _find_connected_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``set_id`` a ``group``. Leader passes repeat while every two at least halve the long-list load."""
    groups = sets.select("set_id", "size", col("set_id").alias("group"))
    load_history = []
    members = sets.withColumn("group", col("set_id"))
    list_length = col("meets")
    for iteration in count():
        index = materialize(build_delta_index(members, threshold), "index")
        probes = _build_probes(select_adaptive_prefixes(members, index, threshold))
        probes, [load] = materialize_measured(
            probes, "probes", F.sum(when(list_length > _CROWDED_LIST, list_length))
        )
        is_last = not load or (iteration >= 2 and 2 * load > load_history[-2])
        load_history.append(load)
        pairs = (
            _find_all_candidates(probes, index, threshold)
            if is_last
            else _find_leader_candidates(probes, index, iteration)
        )
        edges, [num_edges] = materialize_measured(
            _verified(pairs, sets, groups, threshold), "links", F.count("*")
        )
        if num_edges:
            merged = lookup(
                groups, connected_components(edges).toDF("group", "root"), "group"
            )
            groups = materialize(
                merged.select(
                    "set_id", "size", coalesce("root", "group").alias("group")
                ),
                "groups",
            )
            members = sets.join(groups.drop("size"), "set_id")
        if is_last:
            return groups.drop("size")


def _build_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, n: int, total: int, threshold: Fraction
) -> DataFrame:
    """Build frequency-ordered shingle sets for the ``distinct_sets`` with enough shared shingles to match."""
    shared_counts = count_shared_shingles(texts, n, total)
    with_counts = lookup(
        distinct_sets.withColumn("doc_id", col("key.doc_id")), shared_counts, "doc_id"
    )
    candidate_keys = with_counts.filter(
        col("shared") >= _ceil_fraction("size", threshold)
    ).select("key", "set_id")
    sets = materialize(
        build_shingle_sets_df(
            join_by_key(texts, row_key(), candidate_keys, "inner"), n
        ),
        "shingles",
    )
    return materialize(order_shingles_by_frequency(sets, threshold), "ordered")


def _assign_components(docs: DataFrame, threshold: float, n: int) -> DataFrame:
    """Return each row's ``key``, shingle set ``size``, and the smallest key in its component as ``first``."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs)
    is_eligible = isnotnull("key.doc_id") & (col("size") > 0)
    with low_disk_usage_conf(docs.sparkSession):
        set_digests = compute_set_digests(texts, n).withColumn(
            "set_id", monotonically_increasing_id()
        )
        rows, [total] = materialize_measured(set_digests, "sets", F.sum("size"))
        min_exprs = [F.min(name).alias(name) for name in ("set_id", "key")]
        distinct_sets = materialize(
            rows.filter(is_eligible).groupBy("digest", "size").agg(*min_exprs),
            "distinct-sets",
        )
        groups = _find_connected_groups(
            _build_candidate_sets(texts, distinct_sets, n, total, exact_threshold),
            exact_threshold,
        )

    grouped = distinct_sets.join(groups, "set_id", "left").withColumn(
        "group", coalesce("group", "set_id")
    )
    canonical_keys = lookup(
        grouped, grouped.groupBy("group").agg(F.min("key").alias("first")), "group"
    )
    assigned = lookup(
        rows.filter(is_eligible), canonical_keys.select("digest", "first"), "digest"
    )
    return assigned.unionByName(
        rows.filter(~is_eligible).withColumn("first", col("key"))
    ).select("key", "size", "first")


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id) for each row.

    Two rows match if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.
    Shingles are compared by 64-bit hashes of their words after ASCII lowercasing.

    Text with fewer than ``shingle_words`` words forms one shingle, and long text is never truncated. Rows with
    null text or no words never match. Rows with a null id never match and have a null component. Rows that
    share an id are compared independently. Other columns are ignored. Empty input produces an empty result.
    """
    return _assign_components(docs, threshold, shingle_words).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved. Rows with the same id and text are deduplicated to one.
    """
    key_counts = (
        _assign_components(docs, threshold, shingle_words)
        .groupBy("key", "first")
        .count()
    )
    is_kept = col("key") == col("first")
    is_repeated = col("count") > 1
    duplicates, [num_repeated] = materialize_measured(
        key_counts.filter(~is_kept | is_repeated), "dropped", count_if(is_kept)
    )
    unique_docs = join_by_key(docs, row_key(), duplicates.select("key"), "anti")
    if not num_repeated:
        return unique_docs
    repeated_docs = join_by_key(
        docs, row_key(), duplicates.filter(is_kept).select("key"), "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))
