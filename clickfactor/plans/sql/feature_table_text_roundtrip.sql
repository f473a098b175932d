-- Impression rows after a '~'-separated text round trip: empty strings read back as NULL.
SELECT ts, nullif(view_id, '') AS view_id, kid, kwp, nullif(domain_name, '') AS domain_name,
       nullif(trim_url, '') AS trim_url, nullif(referer, '') AS referer, is_keyword_clicked
FROM impressions
