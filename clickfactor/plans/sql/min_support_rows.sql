-- Impression rows whose page and keyword impression totals both exceed 1000.
WITH p AS (SELECT canonical_hash, sum(scaled_impression) AS imp FROM daily_stats GROUP BY 1),
k AS (SELECT keyword_id, sum(scaled_impression) AS imp FROM daily_stats GROUP BY 1)
SELECT i.view_id, i.kid, i.kwp, i.canonical_url_hash, p.imp AS url_tot_imp, k.imp AS kwd_tot_imp
FROM impressions i JOIN p ON p.canonical_hash = i.canonical_url_hash JOIN k ON k.keyword_id = i.kid
WHERE p.imp > 1000 AND k.imp > 1000
