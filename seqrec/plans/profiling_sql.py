"""DuckDB reference SQL for the profiling queries."""

from seqrec.plans.common_sql import (
    ACTIVE_ENTRIES,
    EXPANSION_PATTERN,
    FREQUENT_REVIEWS,
    SEQUENCE_RECORDS,
    WATCH_EVENTS,
)

VALIDATE_RATING_DATA = f"""
WITH {SEQUENCE_RECORDS},
rules AS (
    SELECT 'rating_id_positive' AS rule, count(*) AS checked, count(*) FILTER (movie_id < 1) AS violations FROM ratings
    UNION ALL
    SELECT 'rating_id_known', count(*), count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
    UNION ALL
    SELECT 'item_count', count(*), abs(count(DISTINCT movie_id) - (SELECT count(*) FROM movies)) FROM ratings
    UNION ALL
    SELECT 'catalog_id_positive', count(*), count(*) FILTER (movie_id < 1) FROM movies
    UNION ALL
    SELECT 'lists_readable', count(*), count(*) FILTER (NOT readable) FROM checked
    UNION ALL
    SELECT 'lists_aligned', count(*), count(*) FILTER (NOT aligned) FROM checked WHERE readable
)
SELECT *, violations = 0 AS passed FROM rules
"""

DATASET_PROFILE = f"WITH {ACTIVE_ENTRIES}, {FREQUENT_REVIEWS}, {WATCH_EVENTS}" + "UNION ALL".join(
    f"""
SELECT '{dataset}' AS dataset, '{stage}' AS stage, count(*) AS interactions, count(DISTINCT user_id) AS users,
       count(DISTINCT {item_col}) AS items, interactions / (users * items) AS density, min(length) AS min_length,
       interactions / users AS mean_length, max(length) AS max_length
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS length FROM {source_sql}) HAVING count(*) > 0
"""
    for dataset, item_col, stage, source_sql in [
        ("ratings", "movie_id", "before", "entries"),
        ("ratings", "movie_id", "after", "active"),
        ("book_reviews", "item_id", "before", "reviews"),
        ("book_reviews", "item_id", "after", "frequent"),
        ("watch_log", "video_id", "before", "watches"),
        ("watch_log", "video_id", "after", "watches WHERE in_every_log"),
    ]
)

USER_RATING_HISTOGRAMS = """
WITH users AS (
    SELECT user_id, list(rating) AS stars, min(rating) - if(min(rating) = max(rating), 0.5, 0) AS low,
           max(rating) + if(min(rating) = max(rating), 0.5, 0) AS high
    FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
)
SELECT user_id, bin, low + bin * (high - low) / 9 AS lower_edge,
       len(list_filter(stars, lambda r: least(8, (18 * (r - low))::INT // (2 * (high - low))::INT) = bin)) AS n
FROM (SELECT *, unnest(range(9)) AS bin FROM users)
"""

LONG_TAIL_CURVES = f"""
WITH {ACTIVE_ENTRIES}, {EXPANSION_PATTERN},
totals AS (
    SELECT 'user' AS axis, count(*) AS total FROM active GROUP BY user_id
    UNION ALL SELECT 'item', count(*) FROM active GROUP BY movie_id
),
factors AS (
    SELECT 'original' AS matrix, unnest(['user', 'item']) AS axis, 1::DOUBLE AS factor
    UNION ALL SELECT 'expanded', 'user', sum(by_range) FROM rates GROUP BY row_no
    UNION ALL SELECT 'expanded', 'item', sum(by_range) FROM rates GROUP BY col_no
)
SELECT matrix, axis, row_number() OVER (PARTITION BY matrix, axis ORDER BY totals.total * factor DESC) AS rank,
       totals.total * factor AS total
FROM totals JOIN factors USING (axis)
"""
