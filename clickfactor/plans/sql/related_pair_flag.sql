-- Whether each observed page/keyword category pair is equal or related either way.
WITH lists AS (
  SELECT id, kind, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)),
           lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, 'red' AS kind, red AS txt FROM category_relations
        UNION ALL SELECT id, 'hisim', hisim FROM category_relations
        UNION ALL SELECT id, 'dmozrel', dmozrel FROM category_relations)
), e AS (SELECT id AS src, unnest(related) AS dst FROM lists),
sym AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e), pairs AS (SELECT DISTINCT url_category_id, kwd_category_id FROM impressions)
SELECT p.url_category_id, p.kwd_category_id,
       coalesce(p.url_category_id = p.kwd_category_id, false)
       OR EXISTS (SELECT 1 FROM sym WHERE sym.a = p.url_category_id AND sym.b = p.kwd_category_id) AS isrel
FROM pairs p
