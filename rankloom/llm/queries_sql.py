"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    phrases AS MATERIALIZED (
        SELECT item_id, least(len(words), 10) AS width,
               unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
        FROM (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark) WHERE len(words) > 0
    ),
    windows AS (
        SELECT doc_id, unnest(firsts) AS first,
               unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN firsts]) AS phrase
        FROM (SELECT *, range(1, len(words) - width + 2) AS firsts FROM docs, (SELECT DISTINCT width FROM phrases))
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
        FROM (SELECT *, unnest(range(first, first + width)) AS place FROM windows JOIN phrases USING (phrase))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES = """
    WITH lines AS MATERIALIZED (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ),
    windows AS (
        SELECT *, list(line) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS passage FROM lines
    ),
    later AS (
        SELECT doc_id, place FROM windows
        WHERE len(passage) = 3 AND trim(array_to_string(passage, ''), ' ' || chr(9) || chr(13)) <> ''
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    ),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place - 2, place + 1)) AS place, true AS gone FROM later)
    SELECT doc_id,
           IF(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), ''))
               AS text,
           count(line) AS n_lines, count(gone) AS n_removed
    FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS MATERIALIZED (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
    ) QUALIFY rank <= 5
"""

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE postings AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents) WHERE len(words) > 0
    ),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN postings USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (
            SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
            FROM postings AS a JOIN postings AS b USING (shingle) GROUP BY ALL
        ) JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT other, origin FROM reached JOIN links ON one = doc_id
    )
    SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
