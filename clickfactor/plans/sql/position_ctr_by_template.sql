-- Keyword click rate per template layout and keyword position, with the position-bias weight.
WITH b AS (SELECT DISTINCT * FROM position_bias), j AS (
  SELECT t.page_type_id, t.template_size_id, t.keyword_count, t.template_position, i.kwp,
         i.is_keyword_clicked
  FROM impressions i LEFT JOIN page_templates t ON t.page_id = TRY_CAST(i.template_page_id AS BIGINT)
), g AS (
  SELECT page_type_id, template_size_id, keyword_count, template_position, kwp, count(*) AS impressions,
         CAST(sum(is_keyword_clicked) AS BIGINT) AS clicks
  FROM j GROUP BY ALL
)
SELECT g.*, g.clicks / g.impressions AS ctr, 1e0 / (1 + coalesce(b.score, 0)) AS weight
FROM g LEFT JOIN b ON b.page_type_id = g.page_type_id AND b.template_size_id = g.template_size_id
  AND b.keyword_count = g.keyword_count AND b.template_position = g.template_position
  AND b.keyword_position_id = g.kwp
