-- Per day and keyword: impression rows, keyword clicks and valid ad clicks.
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), imp AS (
  SELECT substr(CAST(ts AS VARCHAR), 1, 8) AS day, kid, count(*) AS impressions,
         sum(is_keyword_clicked) AS kwd_clicks
  FROM impressions WHERE kid IS NOT NULL GROUP BY 1, 2
), ads AS (
  SELECT substr(CAST(ts AS VARCHAR), 1, 8) AS day, keyword_id AS kid, count(*) AS ad_clicks
  FROM valid WHERE keyword_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(i.day, a.day) AS day, coalesce(i.kid, a.kid) AS kid,
       CAST(coalesce(i.impressions, 0) AS BIGINT) AS impressions,
       CAST(coalesce(i.kwd_clicks, 0) AS BIGINT) AS kwd_clicks,
       CAST(coalesce(a.ad_clicks, 0) AS BIGINT) AS ad_clicks
FROM imp i FULL JOIN ads a ON i.day = a.day AND i.kid = a.kid
