"""DuckDB reference implementations of the corpus queries whose exact results can be expressed in plain SQL."""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

EXACT_DEDUP_SQL = r"""
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW copies AS (
    PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n
    FROM documents
),
filled AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines WHERE content <> ''
),
runs AS (
    SELECT doc_id, n AS opens, lead(n, 2) OVER onward AS closes,
           [content, lead(content, 1) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled WINDOW onward AS (PARTITION BY doc_id ORDER BY n)
),
later AS (
    SELECT * FROM runs WHERE closes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opens) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(opens, closes + 1)) AS n, true AS removed FROM later)
SELECT doc_id,
       CASE WHEN count(n) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (removed IS NULL), '')
       END AS text,
       count(n) AS n_lines, count(removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, n) GROUP BY doc_id
"""

BM25_TOP_K_SQL = r"""
WITH terms AS (
    SELECT is_query, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_query, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_query GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM postings),
gains AS (
    SELECT doc_id, term, 10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * documents // length AS m,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight, tf
    FROM postings, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_query) JOIN gains USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
