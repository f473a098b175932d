-- The busiest domain's rows in its chunk whose page and keyword totals exceed 1000, first 100000 in view order.
WITH dom AS (SELECT domain_name, count(*) AS rows FROM impressions GROUP BY domain_name),
ch AS (SELECT domain_name, rows,
              CAST(ceil(50 * sum(rows) OVER (ORDER BY domain_name ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
                        / sum(rows) OVER ()) AS BIGINT) AS chunk_no FROM dom),
pick AS (SELECT domain_name, chunk_no FROM ch WHERE domain_name IS NOT NULL
         ORDER BY rows DESC, domain_name ASC LIMIT 1),
p AS (SELECT canonical_hash, sum(scaled_impression) AS imp FROM daily_stats GROUP BY 1),
k AS (SELECT keyword_id, sum(scaled_impression) AS imp FROM daily_stats GROUP BY 1)
SELECT i.view_id, i.kid, i.kwp, i.ts, i.canonical_url_hash, i.domain_name, p.imp AS url_tot_imp,
       k.imp AS kwd_tot_imp, pick.chunk_no
FROM impressions i JOIN pick ON pick.domain_name = i.domain_name
JOIN p ON p.canonical_hash = i.canonical_url_hash JOIN k ON k.keyword_id = i.kid
WHERE p.imp > 1000 AND k.imp > 1000
ORDER BY i.view_id NULLS FIRST, i.kwp NULLS FIRST, i.ts NULLS FIRST, i.kid NULLS FIRST, i.creative_id NULLS FIRST,
  i.country_code NULLS FIRST, i.metro_code NULLS FIRST, i.template_page_id NULLS FIRST, i.kwt NULLS FIRST,
  i.kbc NULLS FIRST, i.domain_name NULLS FIRST, i.browser_id NULLS FIRST, i.device_id NULLS FIRST,
  i.os_id NULLS FIRST, i.url_category_id NULLS FIRST, i.kwd_category_id NULLS FIRST, i.hour_id NULLS FIRST,
  i.canonical_url_hash NULLS FIRST, i.trim_url NULLS FIRST, i.referer NULLS FIRST, i.visitor_id NULLS FIRST,
  i.is_keyword_clicked NULLS FIRST, i.external_call_bit NULLS FIRST, i.global_bucket_id NULLS FIRST
LIMIT 100000
