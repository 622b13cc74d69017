"""DuckDB SQL reference implementations of the serving queries."""

from seqrec.plans.common_sql import (
    TOP_UNSEEN_MOVIES,
    ENDPOINT_CALLS,
    RATING_ENTRIES,
    RESULT_LINES,
    SEQUENCE_RECORDS,
    json_absent,
    json_integer,
    json_integers,
    json_objects,
    json_text,
)

EXPORT_REQUEST_FILES = f"""
WITH {SEQUENCE_RECORDS},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY user_id) - 1 AS place, (count(*) OVER () + 3) // 4 AS chunk
    FROM current_records
)
SELECT user_id, ids AS sequence, 20 AS top_k, place // chunk AS file_no, place % chunk + 1 AS line_no FROM numbered
"""

_REQUESTS = f"""{SEQUENCE_RECORDS}, {json_objects("requests")},
fields AS (
    SELECT path, line_no, {json_integer("'user_id'")} AS named_user, {json_integers("'sequence'")} AS given,
           {json_integer("'top_k'")} AS k,
           doc IS NOT NULL AND (named_user IS NOT NULL OR {json_absent("'user_id'")})
               AND (given IS NOT NULL OR {json_absent("'sequence'")})
               AND coalesce(k >= 0, {json_absent("'top_k'")}) AS well_formed
    FROM objects
),
asked AS (
    SELECT *, (path, line_no) AS asker, coalesce(given, ids) AS history,
           history[greatest(len(history) - 199, 1):] AS recent,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN history IS NOT NULL THEN 'ok'
                WHEN named_user IS NULL THEN 'no_input' ELSE 'unknown_user' END AS status
    FROM fields LEFT JOIN current_records ON user_id = named_user
)"""

REQUEST_ENCODER_INPUTS = f"""
WITH {_REQUESTS},
resolved AS (
    SELECT path, line_no, if(given IS NULL, 'stored', 'request') AS source, len(recent) AS length,
           list_resize(recent, 211, 0) AS past_ids,
           list_resize(coalesce(range(len(given)), times)[greatest(len(history) - 199, 1):], 211, 0) AS past_timestamps
    FROM asked WHERE status = 'ok'
)
SELECT path, line_no, if(well_formed, named_user, NULL) AS user_id, status, source, length, past_ids, past_timestamps
FROM asked LEFT JOIN resolved USING (path, line_no)
"""

RECOMMEND_REQUESTS = f"""
WITH {_REQUESTS},
{TOP_UNSEEN_MOVIES}
SELECT path, line_no, if(well_formed, named_user, NULL) AS user_id, status,
       if(status = 'ok', coalesce(ranked[:coalesce(k, 10)], []), NULL) AS item_ids
FROM asked LEFT JOIN best USING (asker)
"""

WRITE_BACK_RECOMMENDATIONS = f"""
WITH {RESULT_LINES}
SELECT user_id, coalesce(array_to_string(item_ids, ','), '') AS item_ids, path, line_no FROM last_delivered
"""

BATCH_RECOMMEND_USERS = f"""
WITH {SEQUENCE_RECORDS}, {RESULT_LINES},
asked AS (SELECT user_id AS asker, ids[greatest(len(ids) - 199, 1):] AS recent FROM current_records),
{TOP_UNSEEN_MOVIES}
SELECT asker AS user_id, coalesce(ranked[:20], []) AS item_ids, true AS refreshed
FROM asked LEFT JOIN best USING (asker)
UNION ALL
SELECT user_id, item_ids, false FROM last_delivered ANTI JOIN current_records USING (user_id)
"""

LATEST_FINISHED_RUNS = f"""
WITH {json_objects("runs")},
runs AS (
    SELECT {json_text("'run_id'")} AS run_id, {json_text("'experiment'")} AS experiment,
           {json_text("'status'")} AS status, {json_integer("'start_time'")} AS start_time
    FROM objects WHERE run_id || experiment || status || start_time IS NOT NULL
),
newest AS (
    SELECT * FROM runs WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) = 1
)
SELECT experiment, run_id, start_time, if(run_id IS NULL, 'no_finished_run', NULL) AS error
FROM (SELECT DISTINCT experiment FROM runs) LEFT JOIN newest USING (experiment)
"""

RECOMMENDATION_SUMMARY = f"""
WITH {RESULT_LINES}
SELECT split_part(path, '/', 2) AS run, count(*) AS total_users, coalesce(sum(len(item_ids)), 0)::BIGINT AS total_items,
       round_even(10 * total_items / total_users, 0) / 10 AS avg_recommendations,
       list(line ORDER BY path, line_no)[:3] AS sample_results
FROM results GROUP BY run
"""

FILTER_SEEN_RECOMMENDATIONS = f"""
WITH {RESULT_LINES},
filtered AS (
    SELECT *, list_filter(item_ids, lambda id: id > 0 AND NOT list_contains(coalesce(seen, []), id)) AS remaining
    FROM delivered
    LEFT JOIN (SELECT user_id, list(DISTINCT movie_id) AS seen FROM ratings GROUP BY user_id) USING (user_id)
)
SELECT path, line_no, user_id, remaining[:10] AS item_ids, len(filtered.item_ids) - len(remaining) AS removed
FROM filtered
"""

DELIVERED_TARGET_RANKS = f"""
WITH {RATING_ENTRIES}, {RESULT_LINES}
SELECT path, line_no, user_id, movie_id AS target_id, rating AS target_rating,
       coalesce(nullif(list_position(item_ids[:2500], movie_id), 0), 2501) AS rank, rank <= 10 AS hit_10,
       if(rank <= 10, 1 / log2(rank + 1), 0) AS ndcg_10, 1 / rank AS reciprocal_rank
FROM delivered JOIN entries USING (user_id) WHERE pos = n - 1
"""

ENDPOINT_LATENCY_REPORT = f"""
WITH {ENDPOINT_CALLS}
SELECT endpoint, metric, unit, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.8) AS p80, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95,
       quantile_cont(value, 0.99) AS p99, quantile_cont(value, 0.999) AS p999,
       count(*) / (nullif(max(time_ms) - min(time_ms), 0) / 1000) AS per_second
FROM observations GROUP BY endpoint, metric, unit
"""
