-- The 33-column feature table for days 20260302..20260327 (statistics over the same days).
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
    AND c.ts BETWEEN 2026030200 AND 2026032723
), counts AS (
  SELECT view_id, keyword_id, count(*) AS ad_click FROM valid GROUP BY view_id, keyword_id
), collapsed AS (
  SELECT creative_id, country_code, metro_code, template_page_id, kid, kwt, kbc, domain_name,
         browser_id, device_id, os_id, url_category_id, kwd_category_id, view_id, hour_id,
         canonical_url_hash, trim_url, referer, kwp, visitor_id, external_call_bit, global_bucket_id,
         substr(CAST(ts AS VARCHAR), 1, 8) AS stats_date, 1 AS keyword_impression,
         sum(is_keyword_clicked) AS kwd_click
  FROM impressions WHERE ts BETWEEN 2026030200 AND 2026032723 GROUP BY ALL
), labelled AS (
  SELECT k.*, coalesce(n.ad_click, 0) AS ad_click
  FROM collapsed k LEFT JOIN counts n ON n.view_id = k.view_id AND n.keyword_id = k.kid
  WHERE EXISTS (SELECT 1 FROM counts v WHERE v.view_id IS NOT DISTINCT FROM k.view_id)
), names AS (
  SELECT DISTINCT category_id, category_name FROM categories
), mapped AS (
  SELECT DISTINCT u.canonical_url_hash, n.category_name AS mapped_name
  FROM (SELECT DISTINCT canonical_url_hash, url_category_id FROM url_categories
        WHERE url_category_id IS NOT NULL) u
  LEFT JOIN names n ON n.category_id = u.url_category_id
), mapped_pages AS (
  SELECT DISTINCT canonical_url_hash FROM url_categories WHERE url_category_id IS NOT NULL
), bias AS (
  SELECT DISTINCT * FROM position_bias
), enriched AS (
  SELECT l.*, t.keyword_count, 1e0 / (1 + coalesce(b.score, 0)) AS weight,
         CASE WHEN mp.canonical_url_hash IS NOT NULL THEN m.mapped_name ELSE ln.category_name END AS url_category
  FROM labelled l
  LEFT JOIN page_templates t ON t.page_id = TRY_CAST(l.template_page_id AS BIGINT)
  LEFT JOIN bias b ON b.page_type_id = t.page_type_id AND b.template_size_id = t.template_size_id
        AND b.keyword_count = t.keyword_count AND b.template_position = t.template_position
        AND b.keyword_position_id = l.kwp
  LEFT JOIN mapped_pages mp ON mp.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN mapped m ON m.canonical_url_hash = l.canonical_url_hash
  LEFT JOIN names ln ON ln.category_id = l.url_category_id AND mp.canonical_url_hash IS NULL
), up AS (
  SELECT canonical_hash, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260302 AND 20260327 GROUP BY canonical_hash
), kp AS (
  SELECT keyword_id, sum(scaled_impression) AS imp, sum(conversion) AS conv, sum(revenue) AS rev
  FROM daily_stats WHERE stats_day BETWEEN 20260302 AND 20260327 GROUP BY keyword_id
), features AS (
  SELECT e.creative_id, e.country_code, e.metro_code, e.keyword_count, e.kid, e.kwt, e.kbc,
         e.domain_name, e.browser_id, e.device_id, e.os_id, e.url_category, e.kwd_category_id,
         e.view_id, e.hour_id, e.canonical_url_hash, e.trim_url, e.referer AS http_referer, e.kwp,
         avg(e.weight) AS weight, CAST(sum(e.keyword_impression) AS BIGINT) AS keyword_impression,
         CAST(sum(e.kwd_click) AS BIGINT) AS kwd_click, CAST(sum(e.ad_click) AS BIGINT) AS ad_click,
         up.imp AS url_tot_imp, CAST(up.conv AS BIGINT) AS url_tot_conv, up.rev AS url_total_revenue,
         kp.imp AS kwd_tot_imp, CAST(kp.conv AS BIGINT) AS kwd_tot_conv, kp.rev AS kwd_total_revenue,
         e.global_bucket_id, e.external_call_bit, e.stats_date
  FROM enriched e
  LEFT JOIN up ON up.canonical_hash = e.canonical_url_hash
  LEFT JOIN kp ON kp.keyword_id = e.kid
  GROUP BY ALL
), dom AS (
  SELECT domain_name, count(*) AS rows FROM features GROUP BY domain_name
), chunks AS (
  SELECT domain_name,
         CAST(ceil(50 * sum(rows) OVER (ORDER BY domain_name ASC NULLS FIRST ROWS UNBOUNDED PRECEDING)
                   / sum(rows) OVER ()) AS BIGINT) AS chunk_no
  FROM dom
)
SELECT f.*, c.chunk_no FROM features f JOIN chunks c ON c.domain_name IS NOT DISTINCT FROM f.domain_name
