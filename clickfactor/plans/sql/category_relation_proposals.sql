-- The ten most similar categories of each one, whether an edge relates them, and the clicks between them.
WITH l AS (SELECT line, row_number() OVER () AS line_no FROM term_vectors),
p AS (SELECT line_no,
             regexp_replace(substr(line, 1, strpos(line, '->') - 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS path,
             list_filter(regexp_split_to_array(substr(line, strpos(line, '->') + 2), '[ \t\n\r\f\v]+'),
                         lambda x: x <> '') AS tokens
      FROM l WHERE strpos(line, '->') > 0),
ids AS (SELECT category_name, max(category_id) AS category_id FROM categories GROUP BY 1),
last_line AS (SELECT ids.category_id, arg_max(p.tokens, p.line_no) AS tokens
              FROM p JOIN ids ON ids.category_name = p.path GROUP BY 1),
tok_pairs AS (SELECT category_id, i, tokens[2 * i + 1] AS term, tokens[2 * i + 2] AS score
          FROM last_line, unnest(range(0, len(tokens) // 2)) t(i)),
parsed AS (SELECT category_id, term, CAST(arg_max(score, i) AS DOUBLE) AS score FROM tok_pairs
           WHERE regexp_matches(score, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') GROUP BY 1, 2), vec AS (SELECT category_id, term, score * idf AS weight FROM parsed JOIN term_idf ON word = term),
n AS (SELECT category_id, sqrt(sum(weight * weight)) AS norm FROM vec GROUP BY 1),
d AS (SELECT a.category_id AS a, b.category_id AS b, sum(a.weight * b.weight) AS dot
      FROM vec a JOIN vec b ON a.term = b.term AND a.category_id < b.category_id GROUP BY 1, 2),
cosines AS (SELECT d.a, d.b, d.dot / (na.norm * nb.norm) AS cosine
FROM d JOIN n na ON na.category_id = d.a JOIN n nb ON nb.category_id = d.b
WHERE na.norm > 0 AND nb.norm > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY round(cosine, 9) DESC, similar_id) AS rank
           FROM (SELECT a AS category_id, b AS similar_id, cosine FROM cosines UNION ALL SELECT b, a, cosine FROM cosines)),
lists AS (
  SELECT id, list_filter(list_transform(list_filter(string_split(coalesce(txt, ''), ' '),
           lambda x: regexp_matches(x, '^[+-]?[0-9]+$')), lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS related
  FROM (SELECT id, red AS txt FROM category_relations UNION ALL SELECT id, hisim FROM category_relations
        UNION ALL SELECT id, dmozrel FROM category_relations)),
edges AS (SELECT id AS src, unnest(related) AS dst FROM lists),
log AS (SELECT DISTINCT * FROM impressions),
rates AS (SELECT kwp, sum(is_keyword_clicked) / count(*) AS rate FROM log GROUP BY 1),
between_two AS (
  SELECT least(url_category_id, kwd_category_id) AS x, greatest(url_category_id, kwd_category_id) AS y,
         count(*) AS impressions, sum(is_keyword_clicked) AS clicks, sum(rate) AS expected_clicks
  FROM log JOIN rates ON log.kwp IS NOT DISTINCT FROM rates.kwp
  WHERE url_category_id IS NOT NULL AND kwd_category_id IS NOT NULL GROUP BY 1, 2)
SELECT category_id, similar_id, rank::INT AS rank, cosine,
       EXISTS (SELECT 1 FROM edges WHERE (src = category_id AND dst = similar_id) OR (src = similar_id AND dst = category_id)) AS related,
       coalesce(impressions, 0)::BIGINT AS impressions, coalesce(clicks, 0)::BIGINT AS clicks, coalesce(expected_clicks, 0) AS expected_clicks
FROM ranked LEFT JOIN between_two ON x = least(category_id, similar_id) AND y = greatest(category_id, similar_id)
WHERE rank <= 10
