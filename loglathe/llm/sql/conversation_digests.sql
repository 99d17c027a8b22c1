-- What an audit of the formatted conversations must find. Markers take 33 characters a turn, and an escape one.
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
  SELECT conv_id, count(*) AS n_turns,
         string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
         coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS learned,
         sum(33 + length(role) + length(text) + len(regexp_extract_all(role || ' ' || text, '<\\*\|'))) AS chars
  FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(learned) AS loss_chars, sha256(learned) AS loss_sha256,
       chars::BIGINT AS formatted_chars
FROM joined
