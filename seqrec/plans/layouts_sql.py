"""DuckDB reference SQL for the layout queries."""

from seqrec.plans.common_sql import RATING_SEQUENCES, WATCH_EVENTS, WATCH_SEQUENCES

_HISTORIES = f"""{RATING_SEQUENCES},
histories AS (
    SELECT user_id, least(n - 1, 200) AS h, ids[n - h:n - 1] AS past, wholes[n - h:n - 1] AS past_stars,
           ids[n] AS target_id, times[n - h:] AS times_with_target
    FROM sequences
)"""

MODEL_INPUT_SLOTS = f"""
WITH {_HISTORIES}
SELECT user_id, h AS length, list_resize(past, 211, 0) AS past_ids, list_resize(past_stars, 211, 0) AS past_ratings,
       list_resize(times_with_target, 211, 0) AS past_timestamps,
       list_resize(past || [target_id], 211, 0) AS supervision_ids,
       list_transform(list_resize(past, 211, 0), lambda id: id <> 0) AS valid, past[-1] AS last_id, target_id
FROM histories
"""

INTERLEAVED_RATING_SEQUENCES = f"""
WITH {_HISTORIES}
SELECT user_id, 2 * h AS length,
       list_resize(flatten(list_transform(list_zip(past, past_stars), lambda e: [e[1], e[2]])), 400, 0) AS tokens,
       list_resize(flatten(list_transform(past, lambda id: [id <> 0, id <> 0])), 400, false) AS valid
FROM histories
"""

MERGED_MODEL_SEQUENCES = f"""
WITH {WATCH_SEQUENCES}
SELECT user_id, [if(n < 20, 0, user_id)] || ids AS ids,
       [0] || list_resize(times[:-6], n, list_max(times[:-6])) AS times,
       [0] || list_resize(actions[:-6], n, 0) AS actions, [0] || list_resize(plays[:-6], n, 0) AS watch_times,
       list_resize([0], n - 4, 0) || lengths[-5:] AS durations
FROM watchers WHERE n > 5
"""

INTERLEAVED_WATCH_SEQUENCES = f"""
WITH {WATCH_EVENTS},
tokens AS (
    SELECT user_id, time_ms, pos >= n - 10 AS is_target, unnest([video_id, action]) AS token,
           unnest([2 * pos, 2 * pos + 1]) AS slot
    FROM watches WHERE n > 10
)
SELECT user_id, list(token ORDER BY slot) AS train_tokens, list(time_ms ORDER BY slot) AS train_times,
       list(token ORDER BY slot) FILTER (NOT is_target OR slot % 2 = 0) AS inference_tokens,
       list(time_ms ORDER BY slot) FILTER (NOT is_target OR slot % 2 = 0) AS inference_times,
       list(slot ORDER BY slot) FILTER (is_target AND slot % 2 = 0) AS target_slots,
       list(token ORDER BY slot) FILTER (is_target AND slot % 2 = 0) AS target_ids,
       list(time_ms ORDER BY slot) FILTER (is_target AND slot % 2 = 0) AS target_times
FROM tokens GROUP BY user_id
"""

RECENT_WINDOW_SPLIT = f"""
WITH {WATCH_SEQUENCES}
SELECT user_id, ids[:greatest(n - 110, 0)] AS prefix, [user_id] || ids[greatest(n - 109, 1):] AS recent,
       [user_id] || ids AS rejoined
FROM watchers
"""

JAGGED_SPLICES = f"""
WITH {WATCH_EVENTS},
pairs AS (
    SELECT user_id, coalesce(list(video_id ORDER BY pos) FILTER (log_index = 0), []) AS a,
           coalesce(list(video_id ORDER BY pos) FILTER (log_index <> 0), []) AS b
    FROM watches GROUP BY user_id
)
SELECT user_id, a || b AS joined, a AS split_left, b AS split_right, b[:10] || a || b[11:] AS prefixed,
       [user_id, 0] || a AS with_context, CASE WHEN len(b) <= len(a) THEN a[:len(a) - len(b)] || b END AS tail_replaced,
       (a || b)[2:] AS without_first, (a || b)[:-2] AS without_last
FROM pairs
"""

JAGGED_DENSE_FORMS = f"""
WITH {WATCH_EVENTS},
clicks AS (
    SELECT user_id, coalesce(list(pos ORDER BY pos) FILTER (is_click <> 0), []) AS click_positions,
           coalesce(list(video_id ORDER BY pos) FILTER (is_click <> 0), []) AS clicked
    FROM watches GROUP BY user_id
)
SELECT *, list_resize(clicked, 50, 0) AS zero_padded, list_resize(clicked, 50, coalesce(clicked[-1], 0)) AS last_padded,
       clicked[:50] AS trimmed
FROM clicks
"""

SEQUENCE_OFFSETS = f"""
WITH {RATING_SEQUENCES}
SELECT user_id, row_number() OVER by_user - 1 AS row_index, n AS length,
       (sum(n) OVER by_user - n)::BIGINT AS start_offset, (sum(n) OVER by_user)::BIGINT AS end_offset
FROM sequences WINDOW by_user AS (ORDER BY user_id)
"""

KEYED_FEATURE_BATCHES = f"""
WITH {WATCH_SEQUENCES},
batched AS (SELECT *, (row_number() OVER (ORDER BY user_id) - 1) // 16 AS batch_no FROM watchers WHERE n > 10),
features AS (
    SELECT batch_no, user_id,
           unnest(['user_id', 'history_ids', 'candidate_ids', 'history_times', 'history_watch_times']) AS feature,
           unnest([[user_id], ids[:-11], ids[-10:], times[:-11], plays[:-11]]) AS own
    FROM batched
),
ends AS (SELECT *, sum(len(own)) OVER (PARTITION BY batch_no, feature ORDER BY user_id)::BIGINT AS stop FROM features)
SELECT batch_no, feature, list(len(own) ORDER BY user_id) AS lengths, [0] || list(stop ORDER BY user_id) AS offsets,
       flatten(list(own ORDER BY user_id)) AS flat_values
FROM ends GROUP BY batch_no, feature
"""

REPEAT_SELECTED_ROWS = """
SELECT row_number() OVER (ORDER BY record_id, copy_no) - 1 AS row_no, *
FROM (
    SELECT record_id, unnest([0, 1, 2]) AS copy_no, user_id, embedding
    FROM sequence_records JOIN user_vectors USING (user_id)
)
"""

SORT_EVENTS_BY_VIDEO = """
SELECT line_no, video_id, user_id, row_number() OVER (ORDER BY video_id, line_no) - 1 AS ascending_position,
       row_number() OVER (ORDER BY video_id DESC, line_no) - 1 AS descending_position
FROM watch_log
"""
