-- An expression: the column `json_text` as JSON, or null. DuckDB alone would accept a trailing comma.
try_cast(if(regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]'), NULL, json_text) AS JSON)
