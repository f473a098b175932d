-- Integer ids of each relation list, per category and kind, in file order.
WITH lists AS (
  SELECT id, kind, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)),
           lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, 'red' AS kind, red AS txt FROM category_relations
        UNION ALL SELECT id, 'hisim', hisim FROM category_relations
        UNION ALL SELECT id, 'dmozrel', dmozrel FROM category_relations)
)
SELECT id, kind, related FROM lists
