"""Brute-force DuckDB SQL reference implementations of `queries`, for documentation and tests."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

DEDUPLICATED_TEXTS = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

MAXIMAL_CHATS = """
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
digested AS (SELECT *, sha256(concat_ws(':', strlen(role), role, text)) AS digest FROM turns),
spelled AS (
    SELECT conv_id, string_agg(digest, '' ORDER BY turn NULLS LAST, digest) AS spelling
    FROM digested GROUP BY conv_id),
different AS (
    SELECT spelling, min(conv_id) AS conv_id, count(*) AS copies FROM spelled GROUP BY spelling),
maximal AS (
    SELECT conv_id, copies FROM different own
    WHERE NOT EXISTS (FROM different other
                      WHERE other.spelling <> own.spelling AND other.spelling ^@ own.spelling))
SELECT conv_id,
       (row_number() OVER (PARTITION BY conv_id ORDER BY min(turn) NULLS LAST) - 1)::INT AS part,
       count(*) AS n_turns, copies,
       string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                  ORDER BY turn NULLS LAST, digest) AS text
FROM digested JOIN maximal USING (conv_id) GROUP BY conv_id, copies, turn // 1024"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 4], ' ')
                                  FOR place IN range(1, greatest(len(words) - 3, 2))
                                  IF len(words) > 0]) AS shingles
    FROM docs),
shingles AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 75 * (own.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM docs
    UNION SELECT other_id, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
USING (doc_id)"""
