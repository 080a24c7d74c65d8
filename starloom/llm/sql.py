"""DuckDB reference SQL for the exactly specified columns of the corpus queries. Tests compare results against it."""

_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def _build_window_ctes(text_expr: str, size: int) -> str:
    """Build two CTEs: ``n_words`` per document, and the ``passage`` of up to ``size`` words starting at each word."""
    return f"""
sizes AS (SELECT doc_id, len({_words(text_expr)}) AS n_words FROM documents),
windows AS (
    SELECT *, place + {size - 1} <= count(*) OVER (PARTITION BY doc_id) AS is_whole,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
           ) AS passage
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_words(text_expr)} AS words FROM documents)
    )
)"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_build_window_ctes(_LOWER_TEXT, 5)},
postings AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, passage FROM windows WHERE is_whole OR place = 1)
),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (passage)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id) GROUP BY doc_id, size
"""

PASSAGE_DEDUP = f"""
WITH {_build_window_ctes("text", 50)},
later AS (SELECT doc_id, place FROM windows WHERE is_whole QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM windows ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, n_words, n_words - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM sizes LEFT JOIN kept USING (doc_id)
"""

# DuckDB has no crc32, so the tests define it. The end-of-text token is a space, which cannot collide with a word.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 5 = 1 AS held_out, unnest(list_append({_words(_LOWER_TEXT)}, ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM totals, tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out, train_tokens
"""

TEXT_MEASURES = rf"""
WITH {_build_window_ctes("text", 3)},
twins AS (SELECT doc_id, place FROM windows WHERE is_whole QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM twins) GROUP BY doc_id
),
texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
)
SELECT doc_id, n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts JOIN sizes USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
