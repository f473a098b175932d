-- Keyword click rate by page/keyword category relation: same, related, unrelated or unknown.
WITH lists AS (
  SELECT id, kind, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)),
           lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, 'red' AS kind, red AS txt FROM category_relations
        UNION ALL SELECT id, 'hisim', hisim FROM category_relations
        UNION ALL SELECT id, 'dmozrel', dmozrel FROM category_relations)
), e AS (SELECT id AS src, unnest(related) AS dst FROM lists),
sym AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
c AS (SELECT CASE WHEN i.url_category_id IS NULL OR i.kwd_category_id IS NULL
                    OR i.url_category_id = -1 OR i.kwd_category_id = -1 THEN 'unknown'
                  WHEN i.url_category_id = i.kwd_category_id THEN 'same'
                  WHEN EXISTS (SELECT 1 FROM sym WHERE sym.a = i.url_category_id AND sym.b = i.kwd_category_id)
                    THEN 'related'
                  ELSE 'unrelated' END AS relation, i.is_keyword_clicked
      FROM impressions i)
SELECT relation, count(*) AS impressions, CAST(sum(is_keyword_clicked) AS BIGINT) AS clicks,
       sum(is_keyword_clicked) / count(*) AS ctr
FROM c GROUP BY 1
