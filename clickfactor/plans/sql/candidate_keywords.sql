-- For pages at frequency ranks 151-160: each keyword's first non-null attributes in log order.
WITH c AS (SELECT canonical_url_hash, count(*) AS count FROM impressions
           WHERE canonical_url_hash IS NOT NULL GROUP BY 1),
band AS (SELECT canonical_url_hash FROM
         (SELECT *, row_number() OVER (ORDER BY count DESC, canonical_url_hash ASC) AS rank FROM c)
         WHERE rank BETWEEN 151 AND 160),
rows AS (SELECT i.* FROM impressions i JOIN band b USING (canonical_url_hash) WHERE i.kid IS NOT NULL)
SELECT canonical_url_hash, kid,
  first(kwd_category_id ORDER BY ts NULLS LAST, view_id NULLS LAST, kwp NULLS LAST, creative_id NULLS LAST, country_code NULLS LAST, metro_code NULLS LAST, template_page_id NULLS LAST, kwt NULLS LAST, kbc NULLS LAST, domain_name NULLS LAST, browser_id NULLS LAST, device_id NULLS LAST, os_id NULLS LAST, url_category_id NULLS LAST, kwd_category_id NULLS LAST, hour_id NULLS LAST, trim_url NULLS LAST, referer NULLS LAST, visitor_id NULLS LAST, is_keyword_clicked NULLS LAST, external_call_bit NULLS LAST, global_bucket_id NULLS LAST) FILTER (WHERE kwd_category_id IS NOT NULL) AS kwd_category_id,
  first(url_category_id ORDER BY ts NULLS LAST, view_id NULLS LAST, kwp NULLS LAST, creative_id NULLS LAST, country_code NULLS LAST, metro_code NULLS LAST, template_page_id NULLS LAST, kwt NULLS LAST, kbc NULLS LAST, domain_name NULLS LAST, browser_id NULLS LAST, device_id NULLS LAST, os_id NULLS LAST, url_category_id NULLS LAST, kwd_category_id NULLS LAST, hour_id NULLS LAST, trim_url NULLS LAST, referer NULLS LAST, visitor_id NULLS LAST, is_keyword_clicked NULLS LAST, external_call_bit NULLS LAST, global_bucket_id NULLS LAST) FILTER (WHERE url_category_id IS NOT NULL) AS url_category_id,
  first(kwt ORDER BY ts NULLS LAST, view_id NULLS LAST, kwp NULLS LAST, creative_id NULLS LAST, country_code NULLS LAST, metro_code NULLS LAST, template_page_id NULLS LAST, kwt NULLS LAST, kbc NULLS LAST, domain_name NULLS LAST, browser_id NULLS LAST, device_id NULLS LAST, os_id NULLS LAST, url_category_id NULLS LAST, kwd_category_id NULLS LAST, hour_id NULLS LAST, trim_url NULLS LAST, referer NULLS LAST, visitor_id NULLS LAST, is_keyword_clicked NULLS LAST, external_call_bit NULLS LAST, global_bucket_id NULLS LAST) FILTER (WHERE kwt IS NOT NULL) AS kwt,
  first(referer ORDER BY ts NULLS LAST, view_id NULLS LAST, kwp NULLS LAST, creative_id NULLS LAST, country_code NULLS LAST, metro_code NULLS LAST, template_page_id NULLS LAST, kwt NULLS LAST, kbc NULLS LAST, domain_name NULLS LAST, browser_id NULLS LAST, device_id NULLS LAST, os_id NULLS LAST, url_category_id NULLS LAST, kwd_category_id NULLS LAST, hour_id NULLS LAST, trim_url NULLS LAST, referer NULLS LAST, visitor_id NULLS LAST, is_keyword_clicked NULLS LAST, external_call_bit NULLS LAST, global_bucket_id NULLS LAST) FILTER (WHERE referer IS NOT NULL) AS referer
FROM rows GROUP BY 1, 2
