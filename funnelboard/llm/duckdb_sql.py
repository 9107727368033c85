"""What the exact corpus queries return, stated in DuckDB SQL. The tests hold the queries against it."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other, a.size, count(*) = greatest(a.size, b.size) AS same_set
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(twin_id, doc_id) AS twin_id
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN (SELECT doc_id, size, min(other) AS twin_id FROM links WHERE same_set GROUP BY ALL) USING (doc_id)
"""

# The columns of the quality rules that need no tokenizer.
WORD_COUNTS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeats FROM repeated GROUP BY doc_id) USING (doc_id)
"""

# Over the tables ``ids`` (conv_id) and ``numbered`` (conv_id, depth from 1, role, text), which have no nulls.
PREFIX_TRIE = r"""
WITH steps AS (
    SELECT conv_id, depth, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS words,
        dense_rank() OVER (ORDER BY role, text) AS symbol
    FROM numbered
), prefixes AS (
    SELECT conv_id, depth, words, list(symbol) OVER (PARTITION BY conv_id ORDER BY depth) AS path FROM steps
    UNION ALL
    SELECT conv_id, 0, 0, [] FROM ids
), members AS (
    SELECT *, depth = max(depth) OVER (PARTITION BY conv_id) AS is_end FROM prefixes
), nodes AS (
    SELECT path, depth, words, min(conv_id) AS conv_id, count(*) AS n_convs, bool_and(is_end) AS is_leaf,
        sha256(coalesce(string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (is_end), '')) AS ends_sha256
    FROM members
    GROUP BY path, depth, words
), subtrees AS (
    SELECT path[:top] AS path, count(*) FILTER (depth = top + 1) AS n_children, count(*) FILTER (is_leaf) AS n_leaves,
        sum((n_convs - 1) * words)::BIGINT AS saved_tokens
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes)
    GROUP BY 1
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children, n_leaves, saved_tokens,
    node.ends_sha256
FROM nodes AS node
JOIN subtrees USING (path)
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1 AND parent.path = node.path[:node.depth - 1]
"""
