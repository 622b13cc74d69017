"""DuckDB reference SQL for the metric and loss queries."""

from seqrec.plans.common_sql import NORMALIZED_MOVIE_VECTORS

SCORED_ROWS = """
scored AS (
    SELECT *, prediction::DOUBLE AS p, label::DOUBLE AS y, coalesce(weight, 1)::DOUBLE AS w,
           least(greatest(p, 1e-12), 1 - 1e-12) AS clipped, -ln(if(y = 1, clipped, 1 - clipped)) AS log_loss,
           ((p >= 0.5) = (y = 1))::INT AS correct
    FROM prediction_log WHERE label IS NOT NULL AND NOT isnan(prediction)
),
binary_rows AS (SELECT * FROM scored WHERE task_type = 'binary')"""


def normalized_entropy_sql(over: str = "") -> str:
    """Return SQL for normalized entropy as an aggregate, or as a window expression if an ``over`` clause is given."""
    positive_rate = (
        f"nullif(nullif(sum(w * y) {over} / nullif(sum(w) {over}, 0), 0), 1)"
    )
    return f"sum(w * log_loss) {over} / sum(w) {over} / -({positive_rate} * ln({positive_rate}) + (1 - {positive_rate}) * ln(1 - {positive_rate}))"


CLASSIFICATION_METRICS = f"""
WITH {SCORED_ROWS}
SELECT phase, task, count(*) AS n, sum(w) AS weight_sum, sum(w * y) / nullif(sum(w), 0) AS positive_rate,
       {normalized_entropy_sql()} AS ne, sum(w * correct) / nullif(sum(w), 0) AS accuracy
FROM binary_rows GROUP BY phase, task
"""

REGRESSION_ERRORS = f"""
WITH {SCORED_ROWS}
SELECT phase, task, count(*) AS n, sum(w) AS weight_sum, sum(w * (p - y) ** 2) / nullif(sum(w), 0) AS mse,
       sum(w * abs(p - y)) / nullif(sum(w), 0) AS mae
FROM scored WHERE task_type = 'regression' GROUP BY phase, task
"""

GROUPED_AUC = f"""
WITH {SCORED_ROWS},
request_areas AS (
    SELECT phase, task, avg((sign(a.p - b.p) + 1) / 2) FILTER (a.y > b.y) AS auc
    FROM binary_rows a JOIN binary_rows b USING (phase, task, request_id) GROUP BY phase, task, request_id
)
SELECT phase, task, count(*) AS requests, count(auc) AS scored_requests, avg(auc) AS gauc
FROM request_areas GROUP BY phase, task
"""

GLOBAL_AUC = f"""
WITH {SCORED_ROWS},
placed AS (
    SELECT *, sum(w * (1 - y)) OVER (PARTITION BY phase, task ORDER BY p)
              - sum(w * (1 - y)) OVER (PARTITION BY phase, task, p) / 2 AS beaten
    FROM binary_rows
)
SELECT phase, task, sum(w * y) AS positive_weight, sum(w * (1 - y)) AS negative_weight,
       sum(w * y * beaten) / nullif(positive_weight * negative_weight, 0) AS auc
FROM placed GROUP BY phase, task
"""

WINDOWED_METRICS = f"""
WITH {SCORED_ROWS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY phase, task ORDER BY logged_at, request_id, candidate_no) AS row_no,
           count(*) OVER (PARTITION BY phase, task) AS last_no
    FROM binary_rows
)""" + "UNION ALL".join(
    f"""
SELECT phase, task, row_no, count(*) OVER recent AS window_rows, {normalized_entropy_sql("OVER recent")} AS ne,
       sum(w * correct) OVER recent / nullif(sum(w) OVER recent, 0) AS accuracy
FROM numbered WHERE {phase_filter}
WINDOW recent AS (PARTITION BY phase, task ORDER BY row_no ROWS {window_size - 1} PRECEDING)
QUALIFY row_no % 40 = 0 OR row_no = last_no
"""
    for phase_filter, window_size in [
        ("phase = 'train'", 2500),
        ("phase <> 'train'", 1000),
    ]
)

MERGE_WORKER_METRICS = f"""
WITH {SCORED_ROWS},
merged AS (SELECT *, avg(correct) OVER (PARTITION BY phase, task) AS merged_mean FROM binary_rows)
SELECT phase, task, worker, count(*) AS n, sum(correct)::BIGINT AS correct, avg(correct) AS worker_mean, merged_mean
FROM merged GROUP BY phase, task, worker, merged_mean
"""

MULTITASK_LOSS = f"""
WITH {SCORED_ROWS},
tasks AS (
    SELECT phase, task, task_type,
           0.2 * sum(w * if(task_type = 'binary', log_loss, (p - y) ** 2)) / greatest(sum(w), 1) AS loss
    FROM scored WHERE task_type IN ('binary', 'regression') GROUP BY phase, task, task_type
)
SELECT *, sum(loss) OVER (PARTITION BY phase) AS total_loss FROM tasks
"""

RATING_BINARY_LOSS = f"""
WITH {NORMALIZED_MOVIE_VECTORS},
users AS (SELECT user_id, embedding::DOUBLE[] AS v FROM user_vectors WHERE embedding IS NOT NULL),
logits AS (
    SELECT rating, list_dot_product(v, unit) / greatest(sqrt(list_dot_product(v, v)), 1e-6) / 0.05 AS z
    FROM ratings JOIN users USING (user_id) JOIN unit_movies USING (movie_id)
    WHERE rating IS NOT NULL AND movie_id <> 0
)
SELECT count(*) AS n, (SELECT count(*) FROM ratings) - count(*) AS skipped,
       avg(ln(1 + exp(z)) - rating / 5 * z) AS mean_loss
FROM logits
"""
