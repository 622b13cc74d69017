"""DuckDB reference SQL for the period queries."""

from seqrec.plans.common_sql import PERIOD_BLOCKS

SAMPLES_AS_OF = f"""{PERIOD_BLOCKS},
earlier AS (
    SELECT own.user_id, own.block, flatten(list(past.history_ids ORDER BY past.block)) AS ids,
           flatten(list(past.history_ratings ORDER BY past.block)) AS stars
    FROM blocks own JOIN blocks past ON own.user_id = past.user_id AND past.block < own.block AND past.block <> 9
    GROUP BY own.user_id, own.block
),
samples AS (
    SELECT user_id, block, coalesce(ids[:16351], []) AS past_ids, coalesce(stars[:16351], []) AS past_stars,
           candidate_ids[:if(block > 9, 2048, 32)] AS next_ids,
           candidate_ratings[:if(block > 9, 2048, 32)] AS next_stars
    FROM blocks LEFT JOIN earlier USING (user_id, block) WHERE block > 0
)"""

_RANKING_SAMPLES = f"""
WITH {SAMPLES_AS_OF}
SELECT user_id, block - if(block > 9, 2, 1) AS period, past_ids AS history_ids,
       list_transform(past_stars, lambda r: trunc(r)::BIGINT) AS history_ratings,
       list_transform(past_stars, lambda r: if(r >= 1 AND r < 6, 2 ** (trunc(r) - 1), 0)::BIGINT) AS history_weights,
       list_transform(past_ids, lambda id: id // 11718) AS history_categories, next_ids AS candidate_ids,
       list_transform(next_stars, lambda r: trunc(r)::BIGINT) AS candidate_ratings,
       list_transform(next_stars, lambda r: (r >= 3.5)::BIGINT) AS candidate_labels,
       list_transform(next_ids, lambda id: id // 11718) AS candidate_categories
FROM samples
"""

PERIOD_TRAINING_SAMPLES = f"{_RANKING_SAMPLES} WHERE block <= 9"

PERIOD_INFERENCE_SAMPLES = f"{_RANKING_SAMPLES} WHERE block > 9"

LOAD_PERIOD_BLOCKS = f"""
WITH {PERIOD_BLOCKS}
SELECT user_id, block, shard, block - if(block > 9, 2, 1) AS period,
       CASE WHEN block = 0 THEN 'base' WHEN block < 9 THEN 'train' WHEN block = 9 THEN 'eval'
            ELSE 'inference' END AS role,
       candidate_ids, candidate_ratings, history_ids, history_ratings
FROM blocks
"""

PERIOD_REQUEST_INDEX = f"""
WITH {PERIOD_BLOCKS},
requests AS (SELECT block - if(block > 9, 2, 1) AS period, user_id, shard FROM blocks WHERE block NOT IN (0, 9))
SELECT *, row_number() OVER (PARTITION BY period ORDER BY shard, user_id) - 1 AS request_no,
       count(*) OVER (PARTITION BY period, shard) AS shard_requests,
       count(*) OVER (PARTITION BY period ORDER BY shard) AS cumulative_requests,
       shard = (SELECT min(shard) FROM period_lines) AS in_subset
FROM requests
"""

TRANSPOSE_PERIOD_HISTORIES = f"""
WITH {PERIOD_BLOCKS},
grid AS (
    SELECT user_id, unnest(range(12))::INT AS block FROM split_lines
    WHERE user_id IN (SELECT user_id FROM blocks) OR user_id NOT IN (SELECT user_id FROM active_blocks)
),
filled AS (
    SELECT block, user_id, coalesce(history_ids, []) AS item_ids, coalesce(len(history_ids), 0) AS length
    FROM grid LEFT JOIN blocks USING (user_id, block)
)
SELECT *, (sum(length) OVER (ORDER BY user_id, block) - length)::BIGINT AS source_offset,
       (sum(length) OVER (ORDER BY block, user_id) - length)::BIGINT AS transposed_offset
FROM filled
"""
