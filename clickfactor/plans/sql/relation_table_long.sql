-- Each used category's neighbours by kind and position, one NULL row when it has none.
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
), kinds AS (SELECT unnest(['red', 'hisim', 'dmozrel']) AS kind),
w AS (SELECT u.category_id, k.kind, l.related FROM used u CROSS JOIN kinds k
      LEFT JOIN lists l ON l.id = u.category_id AND l.kind = k.kind)
SELECT category_id, kind, CAST(unnest(generate_series(1, len(related))) AS INTEGER) AS pos,
       unnest(related) AS neighbour
FROM w WHERE len(related) > 0
UNION ALL
SELECT category_id, kind, NULL, NULL FROM w WHERE related IS NULL OR len(related) = 0
