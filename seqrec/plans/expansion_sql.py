"""DuckDB reference SQL for the rating matrix queries."""

from seqrec.plans.common_sql import ACTIVE_ENTRIES, EXPANSION_PATTERN

_MATRIX = f"""{ACTIVE_ENTRIES},
cells AS (SELECT user_id, movie_id, sum(rating) AS value FROM active GROUP BY user_id, movie_id),
shape AS (
    SELECT count(DISTINCT user_id) AS r, count(DISTINCT movie_id) AS c, count(*) AS z, sum(value) / (r * c) AS mean
    FROM cells
)"""

NORMALIZED_RATING_MATRIX = f"""
WITH {_MATRIX}
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS row_no,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS col_no, value,
       (value - mean) / coalesce(nullif(max(abs(value - mean)) OVER (), 0), 1) AS normalized
FROM cells, shape
"""

EXPANSION_FORECAST = f"""
WITH {_MATRIX}, {EXPANSION_PATTERN},
scaled AS (SELECT unnest(['minmax', 'abs']) AS scaling, 0.2 * unnest([by_range, by_magnitude]) AS rate FROM rates)
SELECT scaling, avg(rate) AS rate_mean, var_pop(rate) AS rate_variance, min(rate) AS rate_min, max(rate) AS rate_max,
       sum(rate) * z * 0.05 AS expected_samples, expected_samples / nullif(512 * r * c, 0) AS density,
       expected_samples / nullif(16 * r, 0) AS mean_length
FROM scaled, shape GROUP BY scaling, r, c, z
"""
