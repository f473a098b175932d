-- Hourly impressions, keyword clicks and distinct views per domain over the whole log.
SELECT ts, domain_name, count(*) AS impressions, CAST(sum(is_keyword_clicked) AS BIGINT) AS clicks,
       count(DISTINCT view_id) AS views
FROM impressions GROUP BY ts, domain_name
