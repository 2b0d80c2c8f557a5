"""DuckDB SQL reference implementations of the exact jobs in `queries`, assuming unique document ids.

These queries operate directly on words and lines, without hashing, bitmaps or automata.
"""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_EXPR = "coalesce(text, '')"
_LOWER_TEXT_EXPR = f"translate({_TEXT_EXPR}, '{ascii_uppercase}', '{ascii_lowercase}')"

QUALITY_METRICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT_EXPR}, '{_WORD_PATTERN}') AS words,
        regexp_replace({_TEXT_EXPR}, '{_WHITESPACE_PATTERN}', '', 'g') AS ink,
        [line FOR line IN split({_TEXT_EXPR}, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
triples AS (
    SELECT doc_id, place, list(word) OVER ahead AS triple FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeats AS (
    FROM triples WHERE len(triple) = 3 QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY ALL
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(ink) AS word_chars,
        len(regexp_extract_all(ink, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines, len(regexp_extract_all(ink, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(ink, '\p{{Lu}}')) AS n_capitals
    FROM texts LEFT JOIN covered USING (doc_id)
),
judged AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::INT
        + 16 * (n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines)::INT
        + 32 * (2 * n_letters < word_chars)::INT
        + 64 * (100 * n_capitals > 60 * n_letters)::INT
        + 128 * (n_words > 100000)::INT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_bits % 4 > 0 AS base_failed, failed_bits % 128 = 0 AS kept, failed_bits,
    2 AS policy_version
FROM judged
"""

LINE_DEDUP_SQL = f"""
WITH texts AS (
    SELECT doc_id, split({_TEXT_EXPR}, chr(10)) AS lines, split({_LOWER_TEXT_EXPR}, chr(10)) AS lowered
    FROM documents
),
keyed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(lowered), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS line_key
    FROM texts
),
shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, '{_ALNUM_WORD_PATTERN}') AS words FROM documents
),
items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id,
        regexp_extract_all({_LOWER_TEXT_EXPR}, '{_ALNUM_WORD_PATTERN}') AS words, least(len(words), 13) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width,
        unnest([words[n + 1 : n + width] FOR n IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS run FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
passages AS (
    SELECT doc_id, place, width, run[:width] AS passage
    FROM runs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM passages JOIN windows USING (width, passage)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_EXPR}, '{_WORD_PATTERN}') AS words FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, shingle FROM runs WHERE len(shingle) = 4 OR place = 1)
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY ALL
"""
