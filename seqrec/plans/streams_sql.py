"""DuckDB SQL batch queries that reproduce the final output tables of the streaming jobs."""

from seqrec.plans.common_sql import ENDPOINT_CALLS, RATING_SEQUENCES, SEQUENCE_RECORDS
from seqrec.plans.periods_sql import SAMPLES_AS_OF
from seqrec.plans.quality_sql import SCORED_ROWS, normalized_entropy_sql

STREAM_PERIOD_SAMPLES = f"""
WITH {SAMPLES_AS_OF}
SELECT user_id, block, past_ids AS history_ids, past_stars AS history_ratings, next_ids AS candidate_ids,
       next_stars AS candidate_ratings
FROM samples
"""

STREAM_USER_HISTORIES = f"""
WITH {RATING_SEQUENCES}
SELECT user_id, ids[greatest(n - 199, 1):] AS item_ids, stars[greatest(n - 199, 1):] AS ratings,
       times[greatest(n - 199, 1):] AS timestamps, n AS total
FROM sequences
"""

STREAM_FEATURE_UPSERTS = f"""
WITH {SEQUENCE_RECORDS}
SELECT user_id, record_id, sequence_item_ids, sequence_ratings, sequence_timestamps, event_time FROM current_records
"""

STREAM_DAILY_ACTIVE_USERS = """
SELECT floor(time_ms / 86400000)::BIGINT AS period, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM watch_log GROUP BY period
"""

STREAM_PREDICTION_METRICS = f"""
WITH {SCORED_ROWS},
spans AS (SELECT *, unnest([strftime(logged_at, '%Y-%m-%d'), 'lifetime']) AS span FROM scored)
SELECT phase, task, task_type, span, count(*) AS n, {normalized_entropy_sql()} AS ne,
       sum(w * correct) / nullif(sum(w), 0) AS accuracy, NULL::DOUBLE AS mse
FROM spans WHERE task_type = 'binary' GROUP BY phase, task, task_type, span
UNION ALL
SELECT phase, task, task_type, span, count(*), NULL, NULL,
       if(task_type = 'regression', sum(w * (p - y) ** 2) / nullif(sum(w), 0), NULL)
FROM spans WHERE task_type <> 'binary' GROUP BY phase, task, task_type, span
"""

STREAM_ENDPOINT_HEALTH = f"""
WITH {ENDPOINT_CALLS},
figures AS (
    SELECT path, line_no, max(value) FILTER (metric = 'TotalLatencyMs') AS latency,
           max(value) FILTER (metric = 'CacheHit') AS cache_hit
    FROM observations GROUP BY path, line_no
)
SELECT endpoint, floor(time_ms / 3600000)::BIGINT * 3600000 AS hour_start_ms, count(*) AS calls,
       avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms, avg(cache_hit) AS cache_hit_rate
FROM calls LEFT JOIN figures USING (path, line_no) GROUP BY endpoint, hour_start_ms
"""
