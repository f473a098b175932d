-- Keywords with at least 0.5% of all impression rows, with their exact counts and shares.
WITH c AS (SELECT kid, count(*) AS rows FROM impressions GROUP BY kid), n AS (SELECT sum(rows) AS n FROM c)
SELECT kid, rows, rows / n AS share FROM c, n WHERE kid IS NOT NULL AND rows >= n * 0.005
