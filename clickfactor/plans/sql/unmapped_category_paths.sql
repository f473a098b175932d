-- Term-vector line paths that name no taxonomy category, with their line counts.
WITH p AS (SELECT regexp_replace(substr(line, 1, strpos(line, '->') - 1),
                                 '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS path
           FROM term_vectors WHERE strpos(line, '->') > 0)
SELECT path, count(*) AS lines FROM p WHERE path NOT IN (SELECT category_name FROM categories) GROUP BY 1
