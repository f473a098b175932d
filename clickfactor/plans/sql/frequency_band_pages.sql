-- Pages at impression-frequency ranks 151 to 160 (all keyword types).
WITH c AS (SELECT canonical_url_hash, count(*) AS count FROM impressions
           WHERE canonical_url_hash IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, canonical_url_hash ASC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank BETWEEN 151 AND 160
