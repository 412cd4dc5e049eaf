-- A word goes if it lies in a 20-word window whose words also start earlier in the corpus.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
),
repeats AS (
    SELECT doc_id, position, word, position + 19 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS is_later
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_later)
        OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
