-- Quality, conversion rate and confidence class of the page and keyword of each (page, keyword).
WITH p AS (SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
           FROM daily_stats GROUP BY 1),
k AS (SELECT keyword_id, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
      FROM daily_stats GROUP BY 1),
pairs AS (SELECT DISTINCT canonical_url_hash, kid FROM impressions)
SELECT x.canonical_url_hash, x.kid,
       CASE WHEN p.imp <> 0 THEN p.rev / p.imp END AS url_qual,
       CASE WHEN p.imp <> 0 THEN p.conv / p.imp END AS url_cr,
       CASE WHEN p.imp > 0 THEN CAST(ceil(log10(p.imp)) AS BIGINT) END AS url_conf_class,
       CASE WHEN k.imp <> 0 THEN k.rev / k.imp END AS kwd_qual,
       CASE WHEN k.imp <> 0 THEN k.conv / k.imp END AS kwd_cr,
       CASE WHEN k.imp > 0 THEN CAST(ceil(log10(k.imp)) AS BIGINT) END AS kwd_conf_class
FROM pairs x LEFT JOIN p ON p.canonical_hash = x.canonical_url_hash LEFT JOIN k ON k.keyword_id = x.kid
