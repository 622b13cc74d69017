"""DuckDB reference SQL for the preparation queries."""

from seqrec.plans.common_sql import (
    FREQUENT_REVIEWS,
    RATING_ENTRIES,
    RATING_SEQUENCES,
    WATCH_EVENTS,
    WATCH_SEQUENCES,
    WATCHER_CODES,
)


def _sorted_code(column: str) -> str:
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) - 1 END AS {column}"


PREPARE_RATING_SEQUENCES = f"""
WITH {RATING_ENTRIES},
codes AS (
    SELECT user_id, {", ".join(map(_sorted_code, ["sex", "age_group", "occupation", "zip_code"]))}
    FROM user_profiles
)
SELECT user_id, pos AS position, movie_id, rating, unix_timestamp,
       CASE WHEN user_id <= floor(0.9 * count(DISTINCT user_id) OVER ()) THEN 'train' ELSE 'test' END AS split,
       sex, age_group, occupation, zip_code
FROM entries LEFT JOIN codes USING (user_id)
"""

PREPARE_REVIEW_SEQUENCES = f"""
WITH {FREQUENT_REVIEWS},
coded AS (
    SELECT dense_rank() OVER (ORDER BY user_id) - 1 AS user_code, user_id AS source_user_id,
           dense_rank() OVER (ORDER BY item_id) - 1 AS item, rating, unix_timestamp
    FROM frequent
)
SELECT user_code AS user_id, source_user_id, list(item ORDER BY unix_timestamp, item, rating) AS item_ids,
       list(rating ORDER BY unix_timestamp, item, rating) AS ratings,
       list(unix_timestamp ORDER BY unix_timestamp) AS timestamps
FROM coded GROUP BY user_code, source_user_id HAVING count(*) >= 5
"""

PREPARE_WATCH_SEQUENCES = f"""
WITH {WATCH_EVENTS}, {WATCHER_CODES},
lists AS (
    SELECT user_id, list(video_id ORDER BY pos) AS video_id, list(time_ms ORDER BY pos) AS time_ms,
           list(action ORDER BY pos) AS action_weights, list(play_time_ms ORDER BY pos) AS play_time_ms,
           list(duration_ms ORDER BY pos) AS duration_ms
    FROM watches WHERE in_every_log GROUP BY user_id
)
SELECT * FROM lists JOIN watcher_codes USING (user_id)
"""

REVIEW_CORE_FIXPOINT = f"""
WITH RECURSIVE {FREQUENT_REVIEWS},
peeling AS (
    SELECT user_id, item_id, count(*) AS reviews, false AS settled FROM reviews GROUP BY user_id, item_id
    UNION ALL
    SELECT user_id, item_id, reviews, all_strong FROM (
        SELECT *, bool_and(strong) OVER () AS all_strong FROM (
            SELECT *, least(sum(reviews) OVER (PARTITION BY user_id), sum(reviews) OVER (PARTITION BY item_id)) >= 5
                AS strong
            FROM peeling WHERE NOT settled
        )
    ) WHERE strong
)
SELECT user_id, item_id, reviews, sum(reviews) OVER (PARTITION BY user_id)::BIGINT AS user_reviews,
       sum(reviews) OVER (PARTITION BY item_id)::BIGINT AS item_reviews
FROM peeling WHERE settled
"""

RETRIEVAL_TRAINING_ROWS = f"""
WITH {RATING_SEQUENCES},
splits AS (SELECT *, unnest(['eval', 'train']) AS split, unnest([n, n - 1]) AS target FROM sequences)
SELECT user_id, split, list_resize(ids[greatest(target - 200, 1):target - 1], 200, 0) AS history_ids,
       list_resize(wholes[greatest(target - 200, 1):target - 1], 200, 0) AS history_ratings,
       list_resize(times[greatest(target - 200, 1):target - 1], 200, 0) AS history_timestamps,
       least(target - 1, 200) AS history_length, ids[target] AS target_id, stars[target] AS target_rating,
       times[target] AS target_timestamp
FROM splits WHERE target > 0
"""

NEXT_ITEM_PAIRS = f"""
WITH {RATING_ENTRIES}
SELECT user_id, pos - greatest(n - 202, 0) AS position, movie_id AS input_id,
       lead(movie_id) OVER (PARTITION BY user_id ORDER BY pos) AS label_id, (label_id <> 0)::DOUBLE AS weight
FROM entries WHERE pos BETWEEN n - 202 AND n - 2 QUALIFY label_id IS NOT NULL
"""

RATING_RANKING_SAMPLES = f"""
WITH {RATING_SEQUENCES}, users AS (SELECT *, least(n - 10, 16373) AS h FROM sequences WHERE n > 10)
SELECT user_id, ids[:h] AS history_ids, wholes[:h] AS history_ratings, times[:h] AS history_timestamps,
       list_transform(wholes[:h], lambda r: CASE WHEN r BETWEEN 1 AND 5 THEN [1, 2, 4, 8, 16][r] ELSE 0 END)
           AS history_weights,
       ids[-10:] AS candidate_ids, wholes[-10:] AS candidate_ratings,
       list_transform(stars[-10:], lambda r: (r >= 3.5)::BIGINT) AS candidate_labels, times[h] AS query_time
FROM users
"""

WATCH_RANKING_SAMPLES = f"""
WITH {WATCH_SEQUENCES}, {WATCHER_CODES},
users AS (
    SELECT *, least(n - 10, 16368) AS h, list_transform(ids, lambda id: (id % 10000000 + 10000000) % 10000000) AS hashed
    FROM watchers JOIN watcher_codes USING (user_id) WHERE n > 10 AND in_every_log
)
SELECT user_id,
       [(user_id % 10000000 + 10000000) % 10000000, user_active_degree % 8, follow_user_num_range % 9,
        fans_user_num_range % 9, friend_user_num_range % 8, register_days_range % 8] AS context,
       hashed[:h] AS history_ids, times[:h] AS history_times, actions[:h] AS history_actions,
       plays[:h] AS history_watch_times, hashed[-10:] AS candidate_ids, actions[-10:] AS candidate_actions,
       plays[-10:] AS candidate_watch_times, list_max(times[:h]) AS query_time
FROM users
"""
