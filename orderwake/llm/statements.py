"""DuckDB SQL reference implementations of the reports, used to cross-check the Spark jobs.

The queries compare every window and every pair by brute force, so they only suit small tables.
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALNUM_WORD_PATTERN}) AS w FROM benchmark),
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALNUM_WORD_PATTERN}) AS w FROM documents),
windows AS (
    SELECT item_id, unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS words
    FROM items WHERE len(w) > 0
),
positions AS (
    SELECT doc_id, unnest(range(len(w))) AS place,
        unnest([w[i + 1:i + 10] FOR i IN range(len(w))]) AS ahead
    FROM texts
),
stretches AS (
    SELECT doc_id, place, ahead[1:size] AS words
    FROM positions, (SELECT DISTINCT len(words) AS size FROM windows)
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + len(words))) AS hit
    FROM stretches JOIN windows USING (words)
),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

REPEATED_WORDS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS w FROM documents),
positions AS (
    SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word,
        unnest([array_to_string(w[i + 1:i + 35], ' ') FOR i IN range(len(w) - 34)]) AS ahead
    FROM texts
),
counted AS (SELECT doc_id, place, word, count(ahead) OVER (PARTITION BY ahead) AS n FROM positions),
marked AS (
    SELECT *, max(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS removed
    FROM counted
),
remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM marked WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""

REPEATED_BYTES = """
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS raw, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
),
positions AS (
    SELECT doc_id, place, hex(raw[place + 1:place + 1]) AS byte,
        CASE WHEN place + 400 <= n_bytes THEN md5_number(raw[place + 1:place + 400]) END AS ahead
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM texts)
),
counted AS (SELECT doc_id, place, byte, count(ahead) OVER (PARTITION BY ahead) AS n FROM positions),
marked AS (
    SELECT *, max(n) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) > 1 AS removed
    FROM counted
),
edged AS (
    SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
),
totals AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(byte, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM edged GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
    sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (doc_id)
"""

BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS w,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
triples AS (
    SELECT doc_id, unnest(range(len(w) - 2)) AS place,
        unnest([array_to_string(w[i + 1:i + 3], ' ') FOR i IN range(len(w) - 2)]) AS words
    FROM texts
),
repeated AS (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN totals USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS w FROM documents),
shingled AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i + 1:i + 2], ' ') FOR i IN range(greatest(len(w) - 1, least(len(w), 1)))
    ]) AS shingles
    FROM texts
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM shingled
JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""
