-- The lines that failed.
SELECT * EXCLUDE (dropped) FROM {{line_outcomes}} WHERE reason IS NOT NULL
