-- Valid ad clicks per view and keyword over days 20260302..20260327.
SELECT c.view_id, c.keyword_id, count(*) AS ad_click
FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
  AND c.ts BETWEEN 2026030200 AND 2026032723
GROUP BY c.view_id, c.keyword_id
