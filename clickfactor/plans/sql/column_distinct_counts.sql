-- Distinct values of every impressions column, without and with NULL as a value.
SELECT 'ts' AS "column", count(DISTINCT ts) AS distinct_non_null, CAST(count(DISTINCT ts) + CASE WHEN count(*) > count(ts) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'view_id' AS "column", count(DISTINCT view_id) AS distinct_non_null, CAST(count(DISTINCT view_id) + CASE WHEN count(*) > count(view_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'kid' AS "column", count(DISTINCT kid) AS distinct_non_null, CAST(count(DISTINCT kid) + CASE WHEN count(*) > count(kid) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'kwp' AS "column", count(DISTINCT kwp) AS distinct_non_null, CAST(count(DISTINCT kwp) + CASE WHEN count(*) > count(kwp) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'creative_id' AS "column", count(DISTINCT creative_id) AS distinct_non_null, CAST(count(DISTINCT creative_id) + CASE WHEN count(*) > count(creative_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'country_code' AS "column", count(DISTINCT country_code) AS distinct_non_null, CAST(count(DISTINCT country_code) + CASE WHEN count(*) > count(country_code) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'metro_code' AS "column", count(DISTINCT metro_code) AS distinct_non_null, CAST(count(DISTINCT metro_code) + CASE WHEN count(*) > count(metro_code) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'template_page_id' AS "column", count(DISTINCT template_page_id) AS distinct_non_null, CAST(count(DISTINCT template_page_id) + CASE WHEN count(*) > count(template_page_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'kwt' AS "column", count(DISTINCT kwt) AS distinct_non_null, CAST(count(DISTINCT kwt) + CASE WHEN count(*) > count(kwt) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'kbc' AS "column", count(DISTINCT kbc) AS distinct_non_null, CAST(count(DISTINCT kbc) + CASE WHEN count(*) > count(kbc) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'domain_name' AS "column", count(DISTINCT domain_name) AS distinct_non_null, CAST(count(DISTINCT domain_name) + CASE WHEN count(*) > count(domain_name) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'browser_id' AS "column", count(DISTINCT browser_id) AS distinct_non_null, CAST(count(DISTINCT browser_id) + CASE WHEN count(*) > count(browser_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'device_id' AS "column", count(DISTINCT device_id) AS distinct_non_null, CAST(count(DISTINCT device_id) + CASE WHEN count(*) > count(device_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'os_id' AS "column", count(DISTINCT os_id) AS distinct_non_null, CAST(count(DISTINCT os_id) + CASE WHEN count(*) > count(os_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'url_category_id' AS "column", count(DISTINCT url_category_id) AS distinct_non_null, CAST(count(DISTINCT url_category_id) + CASE WHEN count(*) > count(url_category_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'kwd_category_id' AS "column", count(DISTINCT kwd_category_id) AS distinct_non_null, CAST(count(DISTINCT kwd_category_id) + CASE WHEN count(*) > count(kwd_category_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'hour_id' AS "column", count(DISTINCT hour_id) AS distinct_non_null, CAST(count(DISTINCT hour_id) + CASE WHEN count(*) > count(hour_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'canonical_url_hash' AS "column", count(DISTINCT canonical_url_hash) AS distinct_non_null, CAST(count(DISTINCT canonical_url_hash) + CASE WHEN count(*) > count(canonical_url_hash) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'trim_url' AS "column", count(DISTINCT trim_url) AS distinct_non_null, CAST(count(DISTINCT trim_url) + CASE WHEN count(*) > count(trim_url) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'referer' AS "column", count(DISTINCT referer) AS distinct_non_null, CAST(count(DISTINCT referer) + CASE WHEN count(*) > count(referer) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'visitor_id' AS "column", count(DISTINCT visitor_id) AS distinct_non_null, CAST(count(DISTINCT visitor_id) + CASE WHEN count(*) > count(visitor_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'is_keyword_clicked' AS "column", count(DISTINCT is_keyword_clicked) AS distinct_non_null, CAST(count(DISTINCT is_keyword_clicked) + CASE WHEN count(*) > count(is_keyword_clicked) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'external_call_bit' AS "column", count(DISTINCT external_call_bit) AS distinct_non_null, CAST(count(DISTINCT external_call_bit) + CASE WHEN count(*) > count(external_call_bit) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
UNION ALL
SELECT 'global_bucket_id' AS "column", count(DISTINCT global_bucket_id) AS distinct_non_null, CAST(count(DISTINCT global_bucket_id) + CASE WHEN count(*) > count(global_bucket_id) THEN 1 ELSE 0 END AS BIGINT) AS distinct_with_null FROM impressions
