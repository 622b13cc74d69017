"""DuckDB SQL reference implementations of the sampling queries that use no randomness."""

from seqrec.plans.common_sql import RATING_ENTRIES, NORMALIZED_MOVIE_VECTORS

BATCH_ITEM_POOLS = f"""
WITH {RATING_ENTRIES}, {NORMALIZED_MOVIE_VECTORS},
pools AS (
    SELECT DISTINCT (dense_rank() OVER (ORDER BY user_id) - 1) // 128 AS batch_no, movie_id
    FROM entries WHERE pos BETWEEN n - 202 AND n - 2
)
SELECT batch_no, movie_id, coalesce(unit, list_resize([0::DOUBLE], 32, 0)) AS embedding
FROM pools LEFT JOIN unit_movies USING (movie_id) WHERE movie_id <> 0
"""
