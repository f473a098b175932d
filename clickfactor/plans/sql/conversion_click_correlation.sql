-- Pearson correlation of the page conversion rate with each row's keyword click.
WITH p AS (SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv
           FROM daily_stats GROUP BY 1),
r AS (SELECT CASE WHEN p.imp <> 0 THEN p.conv / p.imp END AS x, i.is_keyword_clicked AS y
      FROM impressions i LEFT JOIN p ON p.canonical_hash = i.canonical_url_hash)
SELECT CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r,
       count(*) AS n
FROM r WHERE x IS NOT NULL AND y IS NOT NULL
