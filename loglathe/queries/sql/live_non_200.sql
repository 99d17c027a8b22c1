-- Each day's five most frequent response codes other than 200, with their position.
WITH hits AS (SELECT * FROM web_hits)
SELECT * FROM {{panel_non_200}}
