"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        sqrt(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: (p[1] - p[2]) ** 2))) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), grams AS (
    SELECT doc_id, n_words, place, word AS one, lag(word) OVER along || ' ' || word AS two,
        lag(word, 2) OVER along || ' ' || lag(word) OVER along || ' ' || word AS three
    FROM places WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)"""

SHINGLE_LINKS = f"""
WITH RECURSIVE {_WORDS_CTE}, shingles AS (
    SELECT DISTINCT doc_id, coalesce(three, two, one) AS shingle FROM grams WHERE place >= least(n_words, 3)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

SHINGLE_COMPONENTS = f"SELECT doc_id, n_shingles, component_id FROM ({SHINGLE_LINKS})"

BACKOFF_SCORES = f"""
WITH {_WORDS_CTE}, counted AS (
    SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS c0,
        count(one) OVER (PARTITION BY one) - count(one) OVER (PARTITION BY one, doc_id) AS c1,
        count(two) OVER (PARTITION BY two) - count(two) OVER (PARTITION BY two, doc_id) AS c2,
        count(three) OVER (PARTITION BY three) - count(three) OVER (PARTITION BY three, doc_id) AS c3
    FROM grams
), scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS given_up,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER along WHEN c2 > 0 THEN c2 / lag(c1) OVER along
            ELSE greatest(c1, 1) / c0 END AS frequency
    FROM counted WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(frequency) AS n_words, count(*) FILTER (given_up > 0) AS n_backed_off,
    count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(frequency) + given_up * log10(0.4)), 0) AS log10_score,
    log10_score / nullif(n_words, 0) AS mean_log10_score, pow(10, -mean_log10_score) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
