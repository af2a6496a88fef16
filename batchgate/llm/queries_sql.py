"""DuckDB SQL for the corpus reports, limited to the columns expressible in SQL. Intended for small tables."""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

LICENSE_NAMES = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
),
places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(w)), lambda i: w[i + 1 : i + len(phrase)] = phrase)) AS place
    FROM docs JOIN names ON list_has_all(w, phrase)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest(list_transform(range(len(w) - n + 1), lambda i: w[i + 1 : i + n])) AS words
    FROM items WHERE n > 0
),
grams AS (
    SELECT doc_id, unnest(range(len(w) - n + 1)) AS place,
        unnest(list_transform(range(len(w) - n + 1), lambda i: w[i + 1 : i + n])) AS words
    FROM docs JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM grams JOIN windows USING (words)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH sized AS (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest,
        if(payload_bytes >= 1000 AND latest != page_id, latest, NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM sized
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
prefixes AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM prefixes, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INTEGER AS step, filter_order[step] AS letter,
        string_split(left(filter_order, step - 1), '') AS earlier
    FROM prefixes, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
failures AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS bad, list_filter([
        if(len(words) < 50, 'A', NULL),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
),
fates AS (
    SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone FROM failures, steps
),
counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (fails AND len(failed) = 1) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND bad) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts"""
