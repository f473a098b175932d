-- Distinct related-category edges whose source occurs in the log, with the kinds that give them.
WITH lists AS (
  SELECT id, kind, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)),
           lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, 'red' AS kind, red AS txt FROM category_relations
        UNION ALL SELECT id, 'hisim', hisim FROM category_relations
        UNION ALL SELECT id, 'dmozrel', dmozrel FROM category_relations)
), used AS (
  SELECT url_category_id AS category_id FROM impressions WHERE url_category_id IS NOT NULL
  UNION SELECT kwd_category_id FROM impressions WHERE kwd_category_id IS NOT NULL
), e AS (SELECT id AS src, kind, unnest(related) AS dst FROM lists)
SELECT src, dst, list_sort(list_distinct(list(kind))) AS kinds FROM e
WHERE src IN (SELECT category_id FROM used) GROUP BY src, dst
