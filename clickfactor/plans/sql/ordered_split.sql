-- Per view: rows and its split by the position of its first row (60/20/20 cuts).
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), clicked AS (
  SELECT DISTINCT view_id, keyword_id FROM valid WHERE view_id IS NOT NULL AND keyword_id IS NOT NULL
), lab AS (
  SELECT f.*, CASE WHEN c.view_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT * FROM impressions WHERE view_id IS NOT NULL) f
  LEFT JOIN clicked c ON c.view_id = f.view_id AND c.keyword_id = f.kid
), kq AS (
  SELECT keyword_id, CASE WHEN sum(scaled_impression) <> 0 THEN sum(revenue) / sum(scaled_impression) END AS kwd_qual
  FROM daily_stats GROUP BY 1
), uq AS (
  SELECT canonical_hash, CASE WHEN sum(scaled_impression) <> 0 THEN sum(revenue) / sum(scaled_impression) END AS url_qual
  FROM daily_stats GROUP BY 1
), rows AS (
  SELECT lab.*, kq.kwd_qual, uq.url_qual FROM lab
  LEFT JOIN kq ON kq.keyword_id = lab.kid LEFT JOIN uq ON uq.canonical_hash = lab.canonical_url_hash
), idx AS (SELECT view_id, row_number() OVER (ORDER BY view_id NULLS FIRST, kwp NULLS FIRST, kid NULLS FIRST, ts NULLS FIRST, creative_id NULLS FIRST, country_code NULLS FIRST, metro_code NULLS FIRST, template_page_id NULLS FIRST, kwt NULLS FIRST, kbc NULLS FIRST, domain_name NULLS FIRST, browser_id NULLS FIRST, device_id NULLS FIRST, os_id NULLS FIRST, url_category_id NULLS FIRST, kwd_category_id NULLS FIRST, hour_id NULLS FIRST, canonical_url_hash NULLS FIRST, trim_url NULLS FIRST, referer NULLS FIRST, visitor_id NULLS FIRST, is_keyword_clicked NULLS FIRST, external_call_bit NULLS FIRST, global_bucket_id NULLS FIRST) - 1 AS i FROM rows),
n AS (SELECT count(*) AS n FROM idx)
SELECT view_id, count(*) AS rows,
       CASE WHEN min(i) < floor(0.6 * max(n.n)) THEN 'train' WHEN min(i) < floor(0.8 * max(n.n)) THEN 'validation'
            ELSE 'test' END AS split
FROM idx, n GROUP BY view_id
