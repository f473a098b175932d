-- NULL values of every impressions column.
SELECT 'ts' AS "column", count(*) - count(ts) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'view_id' AS "column", count(*) - count(view_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'kid' AS "column", count(*) - count(kid) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'kwp' AS "column", count(*) - count(kwp) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'creative_id' AS "column", count(*) - count(creative_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'country_code' AS "column", count(*) - count(country_code) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'metro_code' AS "column", count(*) - count(metro_code) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'template_page_id' AS "column", count(*) - count(template_page_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'kwt' AS "column", count(*) - count(kwt) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'kbc' AS "column", count(*) - count(kbc) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'domain_name' AS "column", count(*) - count(domain_name) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'browser_id' AS "column", count(*) - count(browser_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'device_id' AS "column", count(*) - count(device_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'os_id' AS "column", count(*) - count(os_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'url_category_id' AS "column", count(*) - count(url_category_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'kwd_category_id' AS "column", count(*) - count(kwd_category_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'hour_id' AS "column", count(*) - count(hour_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'canonical_url_hash' AS "column", count(*) - count(canonical_url_hash) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'trim_url' AS "column", count(*) - count(trim_url) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'referer' AS "column", count(*) - count(referer) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'visitor_id' AS "column", count(*) - count(visitor_id) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'is_keyword_clicked' AS "column", count(*) - count(is_keyword_clicked) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'external_call_bit' AS "column", count(*) - count(external_call_bit) AS nulls, count(*) AS rows FROM impressions
UNION ALL
SELECT 'global_bucket_id' AS "column", count(*) - count(global_bucket_id) AS nulls, count(*) AS rows FROM impressions
