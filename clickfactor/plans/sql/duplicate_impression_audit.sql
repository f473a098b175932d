-- Daily impression rows, distinct rows and exact repeats.
WITH g AS (SELECT *, count(*) AS n FROM impressions GROUP BY ALL)
SELECT substr(CAST(ts AS VARCHAR), 1, 8) AS day, CAST(sum(n) AS BIGINT) AS rows,
       count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeats
FROM g GROUP BY 1
