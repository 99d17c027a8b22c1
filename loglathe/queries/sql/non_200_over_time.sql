-- Each day's five most frequent response codes other than 200.
SELECT day, response, hits FROM {{live_non_200}}
