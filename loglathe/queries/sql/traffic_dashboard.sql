-- All nine panels of the stored hits.
WITH all_hits AS (SELECT * FROM web_hits)
SELECT * FROM {{dashboard_panels}}
