-- Reciprocal rank of the logged keyword order over all labelled views, in both click modes.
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
),
v AS (SELECT view_id,
             coalesce(sum(CASE WHEN label = 1 THEN 1e0 / kwp END), 1e0 / greatest(1, max(kwp))) AS all_clicks,
             coalesce(max(CASE WHEN label = 1 THEN 1e0 / kwp END), 1e0 / greatest(1, max(kwp))) AS first_click
      FROM rows GROUP BY view_id)
SELECT 'all_clicks' AS mode, avg(all_clicks) AS rr, count(*) AS views FROM v
UNION ALL SELECT 'first_click', avg(first_click), count(*) FROM v
