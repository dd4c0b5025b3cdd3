"""Naive DuckDB SQL reference implementations of some queries, used to verify results in tests."""

CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT kind, id, size, first, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS first
        FROM split, (SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE kind = 'item')
        WHERE size > 0 AND (kind = 'document' OR size = least(len(words), 13)))
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.size)) AS word_no
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
), totals AS (
    SELECT id, count(DISTINCT word_no) AS hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE kind = 'document'
"""

REPETITION_COUNTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, word_no,
           word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY word_no)
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no + step) AS n
    FROM (SELECT * FROM windows WHERE phrase IS NOT NULL
          QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

WORD_UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
