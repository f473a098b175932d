-- Impression rows whose page and keyword category ids both lie in the valid taxonomy ranges.
SELECT view_id, kid, kwp, url_category_id, kwd_category_id FROM impressions
WHERE ((url_category_id > 0 AND url_category_id < 160545) OR (url_category_id > 250000 AND url_category_id < 250014))
  AND ((kwd_category_id > 0 AND kwd_category_id < 160545) OR (kwd_category_id > 250000 AND kwd_category_id < 250014))
