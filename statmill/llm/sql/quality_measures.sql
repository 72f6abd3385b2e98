WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
    FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows
    WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM recurring)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
