-- One row per distinct impression of days 20260302..20260327, summing keyword clicks.
SELECT creative_id, country_code, metro_code, template_page_id, kid, kwt, kbc, domain_name,
       browser_id, device_id, os_id, url_category_id, kwd_category_id, view_id, hour_id,
       canonical_url_hash, trim_url, referer, kwp, visitor_id, external_call_bit, global_bucket_id,
       substr(CAST(ts AS VARCHAR), 1, 8) AS stats_date, CAST(1 AS BIGINT) AS keyword_impression,
       CAST(sum(is_keyword_clicked) AS BIGINT) AS kwd_click
FROM impressions WHERE ts BETWEEN 2026030200 AND 2026032723 GROUP BY ALL
