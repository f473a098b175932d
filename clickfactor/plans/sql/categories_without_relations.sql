-- Per relation kind, used categories without a related id of that kind.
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
), kinds AS (SELECT unnest(['red', 'hisim', 'dmozrel']) AS kind)
SELECT k.kind, u.category_id FROM used u, kinds k
WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.id = u.category_id AND l.kind = k.kind AND len(l.related) > 0)
