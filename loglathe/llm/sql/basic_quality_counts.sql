-- The counts behind the two base rules, with windows found by grouping. Ids must be unique.
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w,
         len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
         [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word, 1) OVER d || ' ' || lead(word, 2) OVER d || ' '
                        || lead(word, 3) OVER d || ' ' || lead(word, 4) OVER d AS five
  FROM placed WINDOW d AS (PARTITION BY doc_id ORDER BY place)),
twice AS (SELECT * FROM windows WHERE five IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
  SELECT doc_id, count(DISTINCT inside) AS n
  FROM (SELECT doc_id, unnest(range(place, place + 5)) AS inside FROM twice) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       len(w) < 10 OR 100 * coalesce(n, 0) > 20 * len(w) AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
