-- The stored feature table after a run for days 20260301..20260310 and a (repeated) run for
-- 20260302..20260327: chunks of the later run hold its rows, other chunks keep the earlier rows.
WITH valid_a AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
    AND c.ts BETWEEN 2026030100 AND 2026031023
), counts_a AS (
  SELECT view_id, keyword_id, count(*) AS ad_click FROM valid_a GROUP BY view_id, keyword_id
), collapsed_a AS (
  SELECT creative_id, country_code, metro_code, template_page_id, kid, kwt, kbc, domain_name,
         browser_id, device_id, os_id, url_category_id, kwd_category_id, view_id, hour_id,
         canonical_url_hash, trim_url, referer, kwp, visitor_id, external_call_bit, global_bucket_id,
         substr(CAST(ts AS VARCHAR), 1, 8) AS stats_date, 1 AS keyword_impression,
         sum(is_keyword_clicked) AS kwd_click
  FROM impressions WHERE ts BETWEEN 2026030100 AND 2026031023 GROUP BY ALL
), labelled_a AS (
  SELECT k.*, coalesce(n.ad_click, 0) AS ad_click
  FROM collapsed_a k LEFT JOIN counts_a n ON n.view_id = k.view_id AND n.keyword_id = k.kid
  WHERE EXISTS (SELECT 1 FROM counts_a v WHERE v.view_id IS NOT DISTINCT FROM k.view_id)
), names_a AS (
  SELECT DISTINCT category_id, category_name FROM categories
), mapped_a AS (
  SELECT DISTINCT u.canonical_url_hash, n.category_name AS mapped_name
  FROM (SELECT DISTINCT canonical_url_hash, url_category_id FROM url_categories
        WHERE url_category_id IS NOT NULL) u
  LEFT JOIN names_a n ON n.category_id = u.url_category_id
), mapped_pages_a AS (
  SELECT DISTINCT canonical_url_hash FROM url_categories WHERE url_category_id IS NOT NULL
), bias_a AS (
  SELECT DISTINCT * FROM position_bias
), enriched_a AS (
  SELECT l.*, t.keyword_count, 1e0 / (1 + coalesce(b.score, 0)) AS weight,
         CASE WHEN mp.canonical_url_hash IS NOT NULL THEN m.mapped_name ELSE ln.category_name END AS url_category
  FROM labelled_a l
  LEFT JOIN page_templates t ON t.page_id = TRY_CAST(l.template_page_id AS BIGINT)
  LEFT JOIN bias_a b ON b.page_type_id = t.page_type_id AND b.template_size_id = t.template_size_id
        AND b.keyword_count = t.keyword_count AND b.template_position = t.template_position
        AND b.keyword_position_id = l.kwp
  LEFT JOIN mapped_pages_a mp ON mp.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN mapped_a m ON m.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN names_a ln ON ln.category_id = l.url_category_id AND mp.canonical_url_hash IS NULL
), up_a AS (
  SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260301 AND 20260310 GROUP BY canonical_hash
), kp_a AS (
  SELECT keyword_id, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260301 AND 20260310 GROUP BY keyword_id
), features_a AS (
  SELECT e.creative_id, e.country_code, e.metro_code, e.keyword_count, e.kid, e.kwt, e.kbc,
         e.domain_name, e.browser_id, e.device_id, e.os_id, e.url_category, e.kwd_category_id,
         e.view_id, e.hour_id, e.canonical_url_hash, e.trim_url, e.referer AS http_referer, e.kwp,
         avg(e.weight) AS weight, CAST(sum(e.keyword_impression) AS BIGINT) AS keyword_impression,
         CAST(sum(e.kwd_click) AS BIGINT) AS kwd_click, CAST(sum(e.ad_click) AS BIGINT) AS ad_click,
         up_a.imp AS url_tot_imp, CAST(up_a.conv AS BIGINT) AS url_tot_conv, up_a.rev AS url_total_revenue,
         kp_a.imp AS kwd_tot_imp, CAST(kp_a.conv AS BIGINT) AS kwd_tot_conv, kp_a.rev AS kwd_total_revenue,
         e.global_bucket_id, e.external_call_bit, e.stats_date
  FROM enriched_a e
  LEFT JOIN up_a ON up_a.canonical_hash = e.canonical_url_hash
  LEFT JOIN kp_a ON kp_a.keyword_id = e.kid
  GROUP BY ALL
), dom_a AS (
  SELECT domain_name, count(*) AS rows FROM features_a GROUP BY domain_name
), chunks_a AS (
  SELECT domain_name,
         CAST(ceil(50 * sum(rows) OVER (ORDER BY domain_name ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
                   / sum(rows) OVER ()) AS BIGINT) AS chunk_no
  FROM dom_a
),
run_a AS (SELECT f.*, c.chunk_no FROM features_a f JOIN chunks_a c ON c.domain_name IS NOT DISTINCT FROM f.domain_name
),
valid_b AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
    AND c.ts BETWEEN 2026030200 AND 2026032723
), counts_b AS (
  SELECT view_id, keyword_id, count(*) AS ad_click FROM valid_b GROUP BY view_id, keyword_id
), collapsed_b AS (
  SELECT creative_id, country_code, metro_code, template_page_id, kid, kwt, kbc, domain_name,
         browser_id, device_id, os_id, url_category_id, kwd_category_id, view_id, hour_id,
         canonical_url_hash, trim_url, referer, kwp, visitor_id, external_call_bit, global_bucket_id,
         substr(CAST(ts AS VARCHAR), 1, 8) AS stats_date, 1 AS keyword_impression,
         sum(is_keyword_clicked) AS kwd_click
  FROM impressions WHERE ts BETWEEN 2026030200 AND 2026032723 GROUP BY ALL
), labelled_b AS (
  SELECT k.*, coalesce(n.ad_click, 0) AS ad_click
  FROM collapsed_b k LEFT JOIN counts_b n ON n.view_id = k.view_id AND n.keyword_id = k.kid
  WHERE EXISTS (SELECT 1 FROM counts_b v WHERE v.view_id IS NOT DISTINCT FROM k.view_id)
), names_b AS (
  SELECT DISTINCT category_id, category_name FROM categories
), mapped_b AS (
  SELECT DISTINCT u.canonical_url_hash, n.category_name AS mapped_name
  FROM (SELECT DISTINCT canonical_url_hash, url_category_id FROM url_categories
        WHERE url_category_id IS NOT NULL) u
  LEFT JOIN names_b n ON n.category_id = u.url_category_id
), mapped_pages_b AS (
  SELECT DISTINCT canonical_url_hash FROM url_categories WHERE url_category_id IS NOT NULL
), bias_b AS (
  SELECT DISTINCT * FROM position_bias
), enriched_b AS (
  SELECT l.*, t.keyword_count, 1e0 / (1 + coalesce(b.score, 0)) AS weight,
         CASE WHEN mp.canonical_url_hash IS NOT NULL THEN m.mapped_name ELSE ln.category_name END AS url_category
  FROM labelled_b l
  LEFT JOIN page_templates t ON t.page_id = TRY_CAST(l.template_page_id AS BIGINT)
  LEFT JOIN bias_b b ON b.page_type_id = t.page_type_id AND b.template_size_id = t.template_size_id
        AND b.keyword_count = t.keyword_count AND b.template_position = t.template_position
        AND b.keyword_position_id = l.kwp
  LEFT JOIN mapped_pages_b mp ON mp.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN mapped_b m ON m.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN names_b ln ON ln.category_id = l.url_category_id AND mp.canonical_url_hash IS NULL
), up_b AS (
  SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260302 AND 20260327 GROUP BY canonical_hash
), kp_b AS (
  SELECT keyword_id, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260302 AND 20260327 GROUP BY keyword_id
), features_b AS (
  SELECT e.creative_id, e.country_code, e.metro_code, e.keyword_count, e.kid, e.kwt, e.kbc,
         e.domain_name, e.browser_id, e.device_id, e.os_id, e.url_category, e.kwd_category_id,
         e.view_id, e.hour_id, e.canonical_url_hash, e.trim_url, e.referer AS http_referer, e.kwp,
         avg(e.weight) AS weight, CAST(sum(e.keyword_impression) AS BIGINT) AS keyword_impression,
         CAST(sum(e.kwd_click) AS BIGINT) AS kwd_click, CAST(sum(e.ad_click) AS BIGINT) AS ad_click,
         up_b.imp AS url_tot_imp, CAST(up_b.conv AS BIGINT) AS url_tot_conv, up_b.rev AS url_total_revenue,
         kp_b.imp AS kwd_tot_imp, CAST(kp_b.conv AS BIGINT) AS kwd_tot_conv, kp_b.rev AS kwd_total_revenue,
         e.global_bucket_id, e.external_call_bit, e.stats_date
  FROM enriched_b e
  LEFT JOIN up_b ON up_b.canonical_hash = e.canonical_url_hash
  LEFT JOIN kp_b ON kp_b.keyword_id = e.kid
  GROUP BY ALL
), dom_b AS (
  SELECT domain_name, count(*) AS rows FROM features_b GROUP BY domain_name
), chunks_b AS (
  SELECT domain_name,
         CAST(ceil(50 * sum(rows) OVER (ORDER BY domain_name ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
                   / sum(rows) OVER ()) AS BIGINT) AS chunk_no
  FROM dom_b
),
run_b AS (SELECT f.*, c.chunk_no FROM features_b f JOIN chunks_b c ON c.domain_name IS NOT DISTINCT FROM f.domain_name
)
SELECT * FROM run_b
UNION ALL
SELECT * FROM run_a WHERE chunk_no NOT IN (SELECT DISTINCT chunk_no FROM run_b)
