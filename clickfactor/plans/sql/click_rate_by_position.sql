-- Per keyword position, over views with a valid ad click: impressions, clicked impressions, ad clicks.
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), counts AS (
  SELECT view_id, keyword_id, count(*) AS ad_click FROM valid GROUP BY view_id, keyword_id
), collapsed AS (
  SELECT creative_id, country_code, metro_code, template_page_id, kid, kwt, kbc, domain_name,
         browser_id, device_id, os_id, url_category_id, kwd_category_id, view_id, hour_id,
         canonical_url_hash, trim_url, referer, kwp, visitor_id, external_call_bit, global_bucket_id,
         substr(CAST(ts AS VARCHAR), 1, 8) AS stats_date, sum(is_keyword_clicked) AS kwd_click
  FROM impressions GROUP BY ALL
), labelled AS (
  SELECT k.*, coalesce(n.ad_click, 0) AS ad_click
  FROM collapsed k LEFT JOIN counts n ON n.view_id = k.view_id AND n.keyword_id = k.kid
  WHERE EXISTS (SELECT 1 FROM counts v WHERE v.view_id IS NOT DISTINCT FROM k.view_id)
)
SELECT kwp, count(*) AS impressions, count(*) FILTER (WHERE kwd_click > 0) AS clicked,
       CAST(sum(ad_click) AS BIGINT) AS ad_clicks
FROM labelled GROUP BY kwp
