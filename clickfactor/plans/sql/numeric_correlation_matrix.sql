-- Pearson correlation of every ordered pair of per-row numeric measures, over rows where both are present.
WITH p AS (SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv FROM daily_stats GROUP BY 1),
k AS (SELECT keyword_id, sum(scaled_impression) AS imp, sum(conversion) AS conv FROM daily_stats GROUP BY 1),
r AS (SELECT CAST(i.kwp AS DOUBLE) AS kwp, CAST(i.is_keyword_clicked AS DOUBLE) AS is_keyword_clicked,
             p.imp AS url_tot_imp, CAST(p.conv AS DOUBLE) AS url_tot_conv, k.imp AS kwd_tot_imp,
             CAST(k.conv AS DOUBLE) AS kwd_tot_conv
      FROM impressions i LEFT JOIN p ON p.canonical_hash = i.canonical_url_hash LEFT JOIN k ON k.keyword_id = i.kid)
SELECT 'kwp' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(kwp, kwp))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'kwp' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(kwp, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'kwp' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwp, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwp' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwp, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'kwp' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwp, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwp' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwp) < max(kwp) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwp, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwp IS NOT NULL AND kwd_tot_conv IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, kwp))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'is_keyword_clicked' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(is_keyword_clicked) < max(is_keyword_clicked) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(is_keyword_clicked, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE is_keyword_clicked IS NOT NULL AND kwd_tot_conv IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, kwp))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'url_tot_imp' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_imp) < max(url_tot_imp) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(url_tot_imp, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE url_tot_imp IS NOT NULL AND kwd_tot_conv IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, kwp))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'url_tot_conv' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(url_tot_conv) < max(url_tot_conv) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(url_tot_conv, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE url_tot_conv IS NOT NULL AND kwd_tot_conv IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, kwp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_imp' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_imp) < max(kwd_tot_imp) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwd_tot_imp, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwd_tot_imp IS NOT NULL AND kwd_tot_conv IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'kwp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(kwp) < max(kwp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, kwp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND kwp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'is_keyword_clicked' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(is_keyword_clicked) < max(is_keyword_clicked) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, is_keyword_clicked))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND is_keyword_clicked IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'url_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(url_tot_imp) < max(url_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, url_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND url_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'url_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(url_tot_conv) < max(url_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, url_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND url_tot_conv IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'kwd_tot_imp' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(kwd_tot_imp) < max(kwd_tot_imp) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, kwd_tot_imp))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND kwd_tot_imp IS NOT NULL
UNION ALL
SELECT 'kwd_tot_conv' AS x, 'kwd_tot_conv' AS y, CASE WHEN count(*) >= 2 AND min(kwd_tot_conv) < max(kwd_tot_conv) AND min(kwd_tot_conv) < max(kwd_tot_conv) THEN greatest(-1.0, least(1.0, corr(kwd_tot_conv, kwd_tot_conv))) END AS r, count(*) AS n FROM r WHERE kwd_tot_conv IS NOT NULL AND kwd_tot_conv IS NOT NULL
