"""Brute-force DuckDB SQL reference implementations of the corpus queries, for testing on small tables.

The queries assume that ids are unique and non-null.
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
windows AS (
    SELECT doc_id, start, md5_number(data[start + 1 : start + 400]) AS name
    FROM (SELECT doc_id, data, unnest(range(octet_length(data) - 399)) AS start FROM texts)
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY name) > 1),
gaps AS (
    SELECT doc_id, start AS gap_end, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS gap_start
    FROM repeated
),
cut AS (
    SELECT doc_id, max(gap_end) + 400 AS tail,
        list([coalesce(gap_start, 0), gap_end] ORDER BY gap_end)
            FILTER (gap_start IS NULL OR gap_start < gap_end) AS before_spans
    FROM gaps GROUP BY doc_id
),
remaining AS (
    SELECT doc_id, octet_length(data) AS n_bytes, coalesce(len(before_spans), 0) AS n_spans,
        unhex(coalesce(array_to_string([hex(data[gap[1] + 1 : gap[2]]) FOR gap IN before_spans], ''), ''))
            || data[coalesce(tail, 0) + 1 :] AS kept
    FROM texts LEFT JOIN cut USING (doc_id)
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256 FROM remaining
"""

TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i + 1 : i + 4], ' ') FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT ours.doc_id AS source, theirs.doc_id AS target, count(*) AS common
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT source, target FROM pairs JOIN sizes ours ON ours.doc_id = source JOIN sizes theirs ON theirs.doc_id = target
    WHERE 100 * common >= 80 * (ours.n_shingles + theirs.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS embedding FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part <> 0 FOR part IN embedding])
),
links AS MATERIALIZED (
    SELECT ours.vec_id AS source, theirs.vec_id AS target FROM usable ours, usable theirs
    WHERE ours.vec_id <> theirs.vec_id AND list_cosine_similarity(ours.embedding, theirs.embedding) >= 0.95
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, target FROM reached JOIN links ON source = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

BASE_LICENSE_PHRASES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM documents
),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([
        CASE
            WHEN words[i + 1 : i + 2] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i + 1 : i + 3] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i + 1 : i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END FOR i IN range(len(words))
    ]) AS label FROM texts
)
SELECT doc_id, count(start) AS n_words, count(label) AS n_base,
    min(start) FILTER (label IS NOT NULL) AS first_word, max(start) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS MATERIALIZED (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
shares(per_weight) AS (
    SELECT 0::DOUBLE
    UNION
    SELECT (sum(source_size) - sum(if(weight * per_weight > 3 * source_size, 3 * source_size, 0)))
        / sum(if(weight * per_weight > 3 * source_size, 0, weight))
    FROM shares, sources GROUP BY per_weight
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(per_weight) FROM shares)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
