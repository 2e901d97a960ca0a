-- Trigram stupid-backoff scores of each document against the counts of all other documents.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT *, lag(word) OVER text AS previous, lag(word, 2) OVER text AS earlier
    FROM places WINDOW text AS (PARTITION BY doc ORDER BY place)
), counted AS (
    SELECT doc, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc) AS all_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc) AS unigrams,
           count(previous) OVER (PARTITION BY previous, word)
               - count(previous) OVER (PARTITION BY previous, word, doc) AS bigrams,
           count(earlier) OVER (PARTITION BY earlier, previous, word)
               - count(earlier) OVER (PARTITION BY earlier, previous, word, doc) AS trigrams
    FROM ngrams
), scored AS (
    SELECT doc, unigrams, least(place - 1, 2) - (bigrams > 0)::INT - (trigrams > 0)::INT AS given_up,
           CASE WHEN trigrams > 0 THEN trigrams / lag(bigrams) OVER text
                WHEN bigrams > 0 THEN bigrams / lag(unigrams) OVER text
                ELSE (unigrams + 1) / (all_words + 1) END AS ratio
    FROM counted WINDOW text AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words,
       count(*) FILTER (given_up > 0) AS n_backoffs,
       count(*) FILTER (unigrams = 0) AS n_unseen,
       coalesce(sum(log10(ratio * pow(0.4, given_up))), 0) AS log10_score,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc)
GROUP BY doc, doc_id
