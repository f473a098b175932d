-- Size-balanced chunk (1..50) of each domain over all impression rows, domains ascending, NULL first.
WITH c AS (SELECT domain_name, count(*) AS rows FROM impressions GROUP BY domain_name)
SELECT domain_name, rows,
       CAST(ceil(50 * sum(rows) OVER (ORDER BY domain_name ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
                 / sum(rows) OVER ()) AS BIGINT) AS chunk_no
FROM c
