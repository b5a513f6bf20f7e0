"""Brute-force DuckDB reference implementations of the deduplication queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place, unnest(list_transform(
        range(1, len(words) - 33), lambda n: array_to_string(words[n : n + 34], ' ')
    )) AS passage
    FROM split
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n : n + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
),
sizes AS (SELECT DISTINCT doc_id, n_shingles FROM sized)
SELECT doc_id, coalesce(max(n_shingles), 0) AS n_shingles, min(partner) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BOILERPLATE_FREE_DOCUMENTS = r"""
WITH pages AS (
    SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS site_pages,
           CASE WHEN text <> '' THEN string_split(text, chr(10)) ELSE [] END AS lines
    FROM documents
),
placed AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, unnest(range(len(lines))) AS place
    FROM pages
),
trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM placed
),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages FROM trimmed
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS text
    FROM counted WHERE content = '' OR line_pages < 4 OR 50 * line_pages <= site_pages
    GROUP BY doc_id
)
SELECT doc_id, source, len(lines) AS n_lines, len(lines) - coalesce(n_kept, 0) AS n_dropped,
       coalesce(text, '') AS text
FROM pages LEFT JOIN kept USING (doc_id)
"""
