"""DuckDB reference SQL for the feature queries."""

from seqrec.functions.actions import ACTION_FLAGS
from seqrec.operators.dictionaries import RATING_USER_FEATURES, WATCH_USER_FEATURES
from seqrec.plans.common_sql import (
    RATING_ENTRIES,
    RATING_SEQUENCES,
    SEQUENCE_RECORDS,
    WATCH_EVENTS,
)

INGEST_USER_FEATURES = f"""
WITH {SEQUENCE_RECORDS}
SELECT user_id, record_id, event_time, ids AS item_ids, stars AS ratings, times AS timestamps, versions
FROM current_records
"""

PROFILE_CODE_DICTIONARY = "UNION ALL".join(f"""
SELECT '{feature}' AS feature,
       CASE WHEN {feature} IS NULL THEN -1 ELSE rank() OVER (ORDER BY {feature} NULLS LAST) - 1 END AS sorted_code,
       {feature}::VARCHAR AS value, rank() OVER (ORDER BY min((line_no, user_id))) AS first_seen_code, count(*) AS users
FROM user_profiles GROUP BY {feature}
""" for feature in (*RATING_USER_FEATURES, *WATCH_USER_FEATURES))

HISTORY_CATEGORY_IDS = f"""
WITH {RATING_ENTRIES},
categories AS (
    SELECT movie_id AS listed, dense_rank() OVER (ORDER BY split_part(genres, '|', 1)) AS category
    FROM movies WHERE genres IS NOT NULL
)
SELECT user_id, list(movie_id ORDER BY pos) AS item_ids, list(coalesce(category, 0) ORDER BY pos) AS category_ids
FROM entries LEFT JOIN categories ON listed = greatest(movie_id, 1) WHERE pos >= n - 200 GROUP BY user_id
"""

WATCH_ACTION_VECTORS = f"""
WITH {WATCH_EVENTS},
masks AS (
    SELECT line_no, user_id, action % 32 AS base_action,
           action % 32 + CASE WHEN play_time_ms >= 100000 THEN 224 WHEN play_time_ms >= 60000 THEN 96
                              WHEN play_time_ms >= 30000 THEN 32 ELSE 0 END AS full_action
    FROM watches
)
SELECT line_no, user_id, base_action, full_action AS action,
       list_transform(range(8), lambda b: (full_action >> b) % 2 = 1) AS action_types
FROM masks
"""

WATCH_TASK_LABELS = f"""
WITH {WATCH_EVENTS},
tasks AS (
    SELECT line_no, unnest({[*ACTION_FLAGS, "watch_time"]}) AS task, user_id, unnest(range(9)) AS task_no,
           unnest([{", ".join(f"({flag} <> 0)::DOUBLE" for flag in ACTION_FLAGS)}, coalesce(play_time_ms, 0)]) AS label
    FROM watches WHERE n > 10 AND pos >= n - 10
)
SELECT line_no, task, user_id, task_no, if(task_no < 8, 'binary', 'regression') AS task_type, label, 1::DOUBLE AS weight
FROM tasks
"""

POSITION_TIME_BUCKETS = f"""
WITH {RATING_SEQUENCES},
slots AS (
    SELECT user_id, n, unnest(range(n + 1)) AS slot, (times[n]::HUGEINT - unnest([0] || times)) / 60 AS age
    FROM sequences WHERE n > 10
)
SELECT user_id, slot, if(slot = 0, 0, least(n - 9 - least(slot, n - 9) + 1, 8191)) AS position_index,
       least(floor(sqrt(greatest(age, 0))), 2048)::INT AS sqrt_bucket,
       least(floor(ln(greatest(age, 1))), 2048)::INT AS log_bucket
FROM slots
"""

PAIRWISE_GAP_BUCKETS = f"""
WITH {RATING_SEQUENCES},
recent AS (
    SELECT user_id, times[greatest(n - 200, 1):] AS t, unnest(range(least(n - 1, 200))) AS position FROM sequences
)
SELECT user_id, position,
       list_transform(t[:-2], lambda other: least(128, floor(ln(greatest(abs(next - other), 1)) / 0.301))::INT)
           AS buckets
FROM (SELECT *, t[position + 2]::HUGEINT AS next FROM recent)
"""

PERIODIC_TIME_FEATURES = """
SELECT line_no, make_timestamptz(time_ms * 1000) AS event_time,
       (floor(time_ms / 3600000)::BIGINT % 24 + 24) % 24 AS hour_index,
       (floor(time_ms / 86400000)::BIGINT % 7 + 7) % 7 AS day_index,
       cos(hour_index / 24 * 6.28) AS hour_cos, sin(hour_index / 24 * 6.28) AS hour_sin,
       cos(day_index / 7 * 6.28) AS day_cos, sin(day_index / 7 * 6.28) AS day_sin
FROM watch_log
"""

NORMALIZE_USER_VECTORS = """
SELECT user_id, list_transform(v, lambda x: x / greatest(sqrt(list_dot_product(v, v)), 1e-6)) AS l2,
       list_transform(v, lambda x: (x - list_avg(v)) / sqrt(list_var_pop(v) + 1e-6)) AS layer
FROM (SELECT user_id, embedding::DOUBLE[] AS v FROM user_vectors)
"""

SEQUENCE_INPUT_VECTORS = f"""
WITH {RATING_ENTRIES},
recent AS (
    SELECT user_id, pos - greatest(n - 200, 0) AS position, movie_id, n - pos AS position_index,
           least(2048, floor(sqrt((newest - unix_timestamp::HUGEINT) / 60)))::INT AS time_bucket
    FROM (SELECT *, max(unix_timestamp) OVER (PARTITION BY user_id) AS newest FROM entries) WHERE pos >= n - 200
)
SELECT recent.*,
       list_transform(list_zip(m.embedding, p.weights, t.weights), lambda z: sqrt(32) * coalesce(z[1], 0) + z[2] + z[3])
           AS vector
FROM recent
LEFT JOIN movie_vectors m ON m.movie_id = nullif(recent.movie_id, 0)
JOIN model_weights p ON p.tensor = 'position' AND p.row_no = position_index
JOIN model_weights t ON t.tensor = 'time' AND t.row_no = time_bucket
"""

GROUPED_LINEAR_SCORES = """
WITH outputs AS (
    SELECT user_id, occupation, row_no, list_dot_product(embedding::DOUBLE[], weights[:32]::DOUBLE[]) AS product,
           weights[33] AS bias
    FROM user_vectors LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN (FROM model_weights WHERE tensor = 'group_linear') ON row_no // 8 = occupation
    WHERE embedding IS NOT NULL
)
SELECT user_id, occupation, list(product ORDER BY row_no) FILTER (row_no IS NOT NULL) AS products,
       list(product + bias ORDER BY row_no) FILTER (row_no IS NOT NULL) AS scores
FROM outputs GROUP BY user_id, occupation
"""

ADD_USER_CONTEXT_VECTORS = f"""
WITH {RATING_ENTRIES}
SELECT e.user_id, pos AS position, e.movie_id, list_transform(
    range(1, 33), lambda i: coalesce(m.embedding[i], 0)::DOUBLE + coalesce(u.embedding[i], 0)::DOUBLE
) AS vector
FROM entries e
LEFT JOIN movie_vectors m ON m.movie_id = e.movie_id AND m.movie_id <> 0
LEFT JOIN user_vectors u ON u.user_id = e.user_id
"""
