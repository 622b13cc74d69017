"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '{_WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

TEXTS_WITHOUT_REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
        unnest(list_transform(range(1, len(words) - 48), lambda i: md5(array_to_string(words[i:i + 49], ' '))))
            AS passage
    FROM split
), repeats AS (
    SELECT doc_id, place, true AS is_repeat FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), judged AS (
    SELECT doc_id, place, word,
        count(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split) placed
    LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents) texts
WINDOW same AS (PARTITION BY plain)
"""

LONGEST_URL_RULES = f"""
WITH urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(parent, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(parent || prefix, length(parent || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || parent) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
