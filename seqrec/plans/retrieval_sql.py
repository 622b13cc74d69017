"""Brute-force DuckDB SQL reference implementations of the retrieval queries."""

from seqrec.plans.common_sql import (
    TOP_UNSEEN_MOVIES,
    RATING_ENTRIES,
    RATING_SEQUENCES,
    SEQUENCE_RECORDS,
    NORMALIZED_MOVIE_VECTORS,
)

_HELD_OUT = f"""{RATING_SEQUENCES},
held_out AS (
    SELECT user_id, ids[n] AS target_id, stars[n] AS target_rating, ids[greatest(n - 200, 1):n - 1] AS seen
    FROM sequences
)"""

_USER_METRICS = """
ranks AS (
    SELECT user_id, target_rating, least(coalesce(place, 2501), 2501) AS rank
    FROM evaluated LEFT JOIN target_places USING (user_id)
),
user_metrics AS (
    SELECT target_rating, 'hr@' || k AS metric, (rank <= k)::DOUBLE AS value
    FROM (SELECT *, unnest([1, 10, 50, 100, 200, 500, 1000]) AS k FROM ranks)
    UNION ALL
    SELECT target_rating, 'ndcg@' || k, if(rank <= k, 1 / log2(rank + 1), 0)
    FROM (SELECT *, unnest([1, 10, 50, 100, 200]) AS k FROM ranks)
    UNION ALL
    SELECT target_rating, 'mrr', 1 / rank FROM ranks
)"""

TOP_K_INNER_PRODUCT = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
scores AS (
    SELECT q.vec_id AS query_id, x.vec_id AS item_id, list_dot_product(q.v, x.v) AS score
    FROM usable q JOIN usable x ON q.vec_id <> x.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, item_id) AS rank, item_id, score
FROM scores QUALIFY rank <= 10
"""

TOP_K_UNSEEN = """
WITH scores AS (
    SELECT user_id, movie_id, list_dot_product(u.embedding::DOUBLE[], m.embedding::DOUBLE[]) AS score
    FROM user_vectors u, movie_vectors m WHERE u.embedding IS NOT NULL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank, movie_id, score
FROM scores ANTI JOIN ratings USING (user_id, movie_id) QUALIFY rank <= 20
"""

EVALUATE_RETRIEVAL = f"""
WITH {_HELD_OUT}, {NORMALIZED_MOVIE_VECTORS},
evaluated AS (SELECT * FROM held_out JOIN user_vectors USING (user_id) WHERE embedding IS NOT NULL),
target_places AS (
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id ORDER BY list_dot_product(embedding::DOUBLE[], unit) DESC, movie_id)
               AS place
    FROM evaluated JOIN unit_movies ON NOT list_contains(seen, movie_id)
    QUALIFY movie_id = target_id
),
{_USER_METRICS}
SELECT 'all' AS subset, metric, count(*) AS users, avg(value) AS value FROM user_metrics GROUP BY metric
UNION ALL
SELECT 'liked', metric, count(*), avg(value) FROM user_metrics
WHERE target_rating >= 4 AND metric IN ('hr@10', 'hr@50', 'ndcg@10', 'mrr') GROUP BY metric
"""

POPULARITY_BASELINE_METRICS = f"""
WITH {_HELD_OUT},
evaluated AS (SELECT * FROM held_out),
popularity AS (
    SELECT movie_id, count(*) FILTER (pos < n - 1) AS votes
    FROM movies LEFT JOIN entries USING (movie_id) GROUP BY movie_id
),
target_places AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, movie_id) AS place
    FROM held_out JOIN popularity ON NOT list_contains(seen, movie_id) QUALIFY movie_id = target_id
),
{_USER_METRICS}
SELECT metric, count(*) AS users, avg(value) AS value FROM user_metrics GROUP BY metric
"""

MISSING_TARGETS = f"""
WITH {RATING_ENTRIES}
SELECT user_id, movie_id AS target_id, unix_timestamp AS target_timestamp
FROM entries ANTI JOIN movie_vectors USING (movie_id) WHERE pos = n - 1
"""

BACKTEST_STORED_SEQUENCES = f"""
WITH {SEQUENCE_RECORDS},
asked AS (
    SELECT user_id AS asker, ids[-1] AS target_id, ids[greatest(len(ids) - 199, 1):len(ids) - 1] AS recent
    FROM current_records WHERE len(ids) > 0
),
{TOP_UNSEEN_MOVIES}
SELECT asker AS user_id, target_id, list_append(recent, 0) AS past_ids, len(recent) AS length,
       least(coalesce(nullif(list_position(ranked, target_id), 0), 2501), 2501) AS rank
FROM asked LEFT JOIN best USING (asker)
"""
