-- Term scores times the supplied IDF; terms without one dropped.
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
           WHERE regexp_matches(score, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') GROUP BY 1, 2)
SELECT category_id, term, score * idf AS weight FROM parsed JOIN term_idf ON word = term
