-- Distinct category ids of pages and keywords in the log, and where each occurs.
WITH u AS (SELECT url_category_id AS category_id, true AS as_page, false AS as_keyword FROM impressions
           UNION ALL SELECT kwd_category_id, false, true FROM impressions)
SELECT category_id, bool_or(as_page) AS as_page, bool_or(as_keyword) AS as_keyword
FROM u WHERE category_id IS NOT NULL GROUP BY 1
