"""DuckDB common table expressions (CTEs) shared by the other SQL modules."""

RATING_ENTRIES = """
entries AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY unix_timestamp, movie_id, rating) - 1 AS pos,
           count(*) OVER (PARTITION BY user_id) AS n, trunc(rating)::BIGINT AS whole_rating
    FROM ratings WHERE rating IS NOT NULL AND unix_timestamp IS NOT NULL
)"""

RATING_SEQUENCES = f"""{RATING_ENTRIES},
sequences AS (
    SELECT user_id, n, list(movie_id ORDER BY pos) AS ids, list(rating ORDER BY pos) AS stars,
           list(whole_rating ORDER BY pos) AS wholes, list(unix_timestamp ORDER BY pos) AS times
    FROM entries GROUP BY user_id, n
)"""

ACTIVE_ENTRIES = f"""{RATING_ENTRIES},
active AS (SELECT * FROM entries QUALIFY count(DISTINCT unix_timestamp) OVER (PARTITION BY user_id) > 2)"""

FREQUENT_REVIEWS = """
reviews AS (
    SELECT * FROM book_reviews WHERE user_id IS NOT NULL AND rating IS NOT NULL AND unix_timestamp IS NOT NULL
),
frequent AS (
    SELECT * FROM reviews
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5 AND count(*) OVER (PARTITION BY item_id) >= 5
)"""

WATCH_EVENTS = """
watches AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_index, line_no) - 1 AS pos,
           count(*) OVER (PARTITION BY user_id) AS n,
           count(DISTINCT log_index) OVER (PARTITION BY user_id) = count(DISTINCT log_index) OVER () AS in_every_log,
           ((is_click <> 0)::INT + 2 * (is_like <> 0)::INT + 4 * (is_follow <> 0)::INT + 8 * (is_comment <> 0)::INT
            + 16 * (is_forward <> 0)::INT + 32 * (is_hate <> 0)::INT + 64 * (long_view <> 0)::INT
            + 128 * (is_profile_enter <> 0)::INT)::BIGINT AS action
    FROM watch_log
)"""

WATCH_SEQUENCES = f"""{WATCH_EVENTS},
watchers AS (
    SELECT user_id, n, in_every_log, list(video_id ORDER BY pos) AS ids, list(time_ms ORDER BY pos) AS times,
           list(action ORDER BY pos) AS actions, list(coalesce(play_time_ms, 0) ORDER BY pos) AS plays,
           list(coalesce(duration_ms, 0) ORDER BY pos) AS lengths
    FROM watches GROUP BY user_id, n, in_every_log
)"""

WATCHER_CODES = """
first_seen AS (
    SELECT user_id,
           min((line_no, user_id)) OVER (PARTITION BY user_active_degree) AS a,
           min((line_no, user_id)) OVER (PARTITION BY follow_user_num_range) AS b,
           min((line_no, user_id)) OVER (PARTITION BY fans_user_num_range) AS c,
           min((line_no, user_id)) OVER (PARTITION BY friend_user_num_range) AS d,
           min((line_no, user_id)) OVER (PARTITION BY register_days_range) AS e
    FROM user_profiles
),
watcher_codes AS (
    SELECT user_id, dense_rank() OVER (ORDER BY a) AS user_active_degree,
           dense_rank() OVER (ORDER BY b) AS follow_user_num_range,
           dense_rank() OVER (ORDER BY c) AS fans_user_num_range,
           dense_rank() OVER (ORDER BY d) AS friend_user_num_range,
           dense_rank() OVER (ORDER BY e) AS register_days_range
    FROM first_seen
)"""

_NUMBERS = {"BIGINT": r"[+-]?\d+", "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?"}


def _parse_numbers(tokens: str, sql_type: str) -> str:
    """Return SQL that casts a list of tokens to the numeric ``sql_type``, with null for each invalid token."""
    cast_expr = f"CASE WHEN regexp_full_match(token, '{_NUMBERS[sql_type]}') THEN TRY_CAST(token AS {sql_type}) END"
    return f"list_transform({tokens}, lambda token: {cast_expr})"


def _parse_record_list(column: str, sql_type: str) -> str:
    stripped = f"CASE WHEN {column} LIKE '[%]' THEN {column}[2:-2] ELSE {column} END"
    return _parse_numbers(
        f"list_filter(list_transform(string_split({stripped}, ','), lambda t: trim(t, ' ')), lambda t: t <> '')",
        sql_type,
    )


SEQUENCE_RECORDS = f"""
decoded AS (
    SELECT *, {_parse_record_list("sequence_item_ids", "BIGINT")} AS ids,
           {_parse_record_list("sequence_ratings", "DOUBLE")} AS stars,
           {_parse_record_list("sequence_timestamps", "BIGINT")} AS times
    FROM sequence_records
),
checked AS (
    SELECT *, len(ids) = len(stars) AND len(ids) = len(times) AS aligned,
           coalesce(list_count(ids) + list_count(stars) + list_count(times) = len(ids) + len(stars) + len(times), false)
               AS readable
    FROM decoded
),
current_records AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS versions
    FROM checked WHERE readable AND aligned AND user_id IS NOT NULL AND isfinite(event_time)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, record_id DESC) = 1
)"""

PERIOD_BLOCKS = f"""
split_lines AS (
    SELECT user_id, shard,
           list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1), lambda c: trim(c, '"')) AS cells
    FROM period_lines WHERE regexp_full_match(line, '("[^"]*"|[^,"]*)(,("[^"]*"|[^,"]*)){{47}}')
),
active_blocks AS (
    SELECT user_id, shard, block::INT AS block,
           {_parse_numbers("string_split(cells[4 * block + 1], ',')", "BIGINT")} AS candidate_ids,
           {_parse_numbers("string_split(cells[4 * block + 2], ',')", "DOUBLE")} AS candidate_ratings,
           {_parse_numbers("string_split(cells[4 * block + 3], ',')", "BIGINT")} AS history_ids,
           {_parse_numbers("string_split(cells[4 * block + 4], ',')", "DOUBLE")} AS history_ratings
    FROM (SELECT *, unnest(range(12)) AS block FROM split_lines)
    WHERE cells[4 * block + 1:4 * block + 4] <> ['', '', '', '']
),
blocks AS (
    SELECT * FROM active_blocks
    QUALIFY bool_and(
        len(candidate_ids) = len(candidate_ratings) AND len(history_ids) = len(history_ratings)
        AND len(list_filter(candidate_ids || history_ids, lambda id: id >= 0)) = len(candidate_ids || history_ids)
        AND list_count(candidate_ratings || history_ratings) = len(candidate_ratings || history_ratings)
    ) OVER (PARTITION BY user_id)
)"""


def json_objects(folder: str) -> str:
    """Return a CTE of a folder's non-blank lines; ``doc`` is the line if it is a JSON object, otherwise null."""
    return f"""
objects AS (
    SELECT path, line_no, line, CASE WHEN json_valid(line) AND trim(line) LIKE '{{%' THEN line END AS doc
    FROM serving_lines WHERE folder = '{folder}' AND NOT regexp_full_match(line, '\\s*')
)"""


def json_integer(path: str) -> str:
    value = f"TRY_CAST(json_extract_string(doc, {path}) AS BIGINT)"
    return f"CASE WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT') THEN {value} END"


def json_text(path: str, document: str = "doc") -> str:
    return f"CASE WHEN json_type({document}, {path}) = 'VARCHAR' THEN json_extract_string({document}, {path}) END"


def json_integers(path: str) -> str:
    is_int_array = rf"regexp_full_match(json_extract(doc, {path})::VARCHAR, '\[(-?\d+(,-?\d+)*)?\]')"
    values = f"TRY_CAST(json_extract(doc, {path})::VARCHAR AS BIGINT[])"
    return f"CASE WHEN {is_int_array} AND list_count({values}) = len({values}) THEN {values} END"


def json_absent(path: str) -> str:
    return f"coalesce(json_type(doc, {path}), 'NULL') = 'NULL'"


RESULT_LINES = f"""{json_objects("results")},
results AS (
    SELECT path, line_no, line, {json_integer("'user_id'")} AS user_id, {json_integers("'item_ids'")} AS item_ids
    FROM objects
    WHERE doc IS NOT NULL AND (user_id IS NOT NULL OR {json_absent("'user_id'")})
      AND (item_ids IS NOT NULL OR {json_absent("'item_ids'")})
),
delivered AS (SELECT * FROM results WHERE user_id IS NOT NULL AND item_ids IS NOT NULL),
last_delivered AS (
    SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY path DESC, line_no DESC) = 1
)"""

ENDPOINT_CALLS = f"""{json_objects("metrics")},
headers AS (
    SELECT path, line_no, doc, {json_text("'EndpointName'")} AS endpoint,
           {json_integer("'$._log.Timestamp'")} AS time_ms
    FROM objects WHERE json_type(doc, '$._log.Metrics') = 'ARRAY' AND endpoint IS NOT NULL AND time_ms IS NOT NULL
),
declared AS (
    SELECT path, line_no, {json_text("'Name'", "item")} AS metric, {json_text("'Unit'", "item")} AS unit,
           coalesce(json_type(doc, '/' || metric), 'NULL') AS kind,
           TRY_CAST(json_extract_string(doc, '/' || metric) AS DOUBLE) AS value
    FROM (SELECT *, unnest(json_extract(doc, '$._log.Metrics[*]')) AS item FROM headers)
),
calls AS (
    SELECT path, line_no, endpoint, time_ms FROM headers ANTI JOIN (
        SELECT path, line_no FROM declared GROUP BY ALL
        HAVING count(DISTINCT metric) < count(*) OR count(unit) < count(*)
            OR bool_or(kind NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
    ) USING (path, line_no)
),
observations AS (SELECT * FROM calls JOIN declared USING (path, line_no) WHERE value IS NOT NULL)"""

NORMALIZED_MOVIE_VECTORS = """
unit_movies AS (
    SELECT movie_id, list_transform(v, lambda x: x / greatest(sqrt(list_dot_product(v, v)), 1e-6)) AS unit
    FROM (SELECT movie_id, embedding::DOUBLE[] AS v FROM movie_vectors)
)"""

TOP_UNSEEN_MOVIES = f"""{NORMALIZED_MOVIE_VECTORS},
mean_values AS (
    SELECT asker, axis, avg(x) AS x
    FROM (
        SELECT asker, unnest(range(32)) AS axis, unnest(embedding)::DOUBLE AS x
        FROM (SELECT asker, unnest(recent) AS movie_id FROM asked) JOIN movie_vectors USING (movie_id)
    ) GROUP BY asker, axis
),
best AS (
    SELECT asker, list(movie_id ORDER BY round(list_dot_product(query, unit), 13) DESC, movie_id) AS ranked
    FROM (SELECT asker, list(x ORDER BY axis) AS query FROM mean_values GROUP BY asker)
    JOIN asked USING (asker) JOIN unit_movies ON NOT list_contains(recent, movie_id)
    GROUP BY asker
)"""

EXPANSION_PATTERN = """
pattern AS (
    SELECT row_no, unnest(range(len(weights))) AS col_no, unnest(weights)::DOUBLE AS x
    FROM model_weights WHERE tensor = 'expansion'
),
rates AS (
    SELECT *, (x - min(x) OVER ()) / (max(x) OVER () - min(x) OVER ()) AS by_range,
           abs(x) / max(abs(x)) OVER () AS by_magnitude
    FROM pattern
)"""
