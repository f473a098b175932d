-- The three related-id lists of both categories of every observed pair.
WITH lists AS (
  SELECT id, kind, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)),
           lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, 'red' AS kind, red AS txt FROM category_relations
        UNION ALL SELECT id, 'hisim', hisim FROM category_relations
        UNION ALL SELECT id, 'dmozrel', dmozrel FROM category_relations)
), pairs AS (SELECT DISTINCT url_category_id, kwd_category_id FROM impressions)
SELECT p.url_category_id, p.kwd_category_id,
       coalesce(a.related, []::BIGINT[]) AS url_red, coalesce(b.related, []::BIGINT[]) AS url_hisim,
       coalesce(c.related, []::BIGINT[]) AS url_dmozrel, coalesce(d.related, []::BIGINT[]) AS kwd_red,
       coalesce(e.related, []::BIGINT[]) AS kwd_hisim, coalesce(f.related, []::BIGINT[]) AS kwd_dmozrel
FROM pairs p
LEFT JOIN lists a ON a.id = p.url_category_id AND a.kind = 'red'
LEFT JOIN lists b ON b.id = p.url_category_id AND b.kind = 'hisim'
LEFT JOIN lists c ON c.id = p.url_category_id AND c.kind = 'dmozrel'
LEFT JOIN lists d ON d.id = p.kwd_category_id AND d.kind = 'red'
LEFT JOIN lists e ON e.id = p.kwd_category_id AND e.kind = 'hisim'
LEFT JOIN lists f ON f.id = p.kwd_category_id AND f.kind = 'dmozrel'
