-- Daily valid clicks and the share that match no logged impression of their view and keyword.
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), keys AS (SELECT DISTINCT view_id, kid FROM impressions WHERE view_id IS NOT NULL)
SELECT substr(CAST(v.ts AS VARCHAR), 1, 8) AS day, count(*) AS valid,
       count(*) FILTER (WHERE k.view_id IS NULL) AS orphans,
       (count(*) FILTER (WHERE k.view_id IS NULL)) / count(*) AS share
FROM valid v LEFT JOIN keys k ON k.view_id = v.view_id AND k.kid = v.keyword_id
GROUP BY 1
