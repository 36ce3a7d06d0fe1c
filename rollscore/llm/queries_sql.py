"""DuckDB SQL reference implementations of some jobs in ``queries``, assuming unique document ids.

These compare words directly where the operators compare hashes, and join all matching pairs. They
are intended for small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _ngrams_sql(width: str) -> str:
    """Return SQL that lists all n-grams of length ``width`` in the ``words`` column, as strings."""
    starts = f"range(len(words) - {width} + 1)"
    return f"[array_to_string(words[i + 1 : i + {width}], ' ') FOR i IN {starts}]"


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words,
           least(len(words), 13) AS width
    FROM benchmark),
patterns AS (SELECT item, width, unnest({_ngrams_sql("width")}) AS run FROM items WHERE width > 0),
listed AS (
    SELECT doc_id, width, {_ngrams_sql("width")} AS runs
    FROM docs JOIN (SELECT DISTINCT width FROM patterns) ON width <= len(words)),
runs AS (SELECT doc_id, width, unnest(runs) AS run, unnest(range(len(runs))) AS start FROM listed),
hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM runs JOIN patterns USING (width, run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words,
           greatest(least(len(words), 5), 1) AS width
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct({_ngrams_sql("width")}) AS shingles, len(shingles) AS n_shingles
    FROM docs),
held AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one),
classes AS (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
SELECT doc_id, n_shingles, component_id, count(other) AS n_links
FROM sets JOIN classes USING (doc_id) LEFT JOIN links ON doc_id = one GROUP BY ALL
"""

# Gaps and islands: consecutive lines matching earlier lines at a constant offset form a repeated run.
REPEATED_LINES = """
WITH docs AS (SELECT doc_id, text, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM docs),
copies AS (
    SELECT a.doc_id, a.place, line, b.doc_id AS origin, a.place - b.place AS shift,
           a.place - row_number() OVER (
               PARTITION BY a.doc_id, b.doc_id, a.place - b.place ORDER BY a.place) AS run
    FROM lines a JOIN lines b USING (line) WHERE (b.doc_id, b.place) < (a.doc_id, a.place)),
deleted AS (
    SELECT doc_id, place FROM copies
    QUALIFY sum(length(line)) OVER (PARTITION BY doc_id, origin, shift, run) >= 20),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN deleted USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, coalesce(len(parts), 0) AS n_lines, n_lines - coalesce(n_kept, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM docs LEFT JOIN kept USING (doc_id)
"""
