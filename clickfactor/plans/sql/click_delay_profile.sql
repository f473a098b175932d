-- Valid clicks per whole-hour delay after the first impression of their view.
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), first_seen AS (
  SELECT view_id, min(ts) AS fts FROM impressions WHERE view_id IS NOT NULL GROUP BY 1
), keys AS (SELECT DISTINCT view_id, kid FROM impressions WHERE view_id IS NOT NULL)
SELECT CAST(date_diff('hour', strptime(CAST(f.fts AS VARCHAR), '%Y%m%d%H'),
                      strptime(CAST(v.ts AS VARCHAR), '%Y%m%d%H')) AS BIGINT) AS delay_hours,
       count(*) AS clicks
FROM valid v JOIN first_seen f ON f.view_id = v.view_id
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.view_id = v.view_id AND k.kid = v.keyword_id)
GROUP BY 1
