-- Frequency, share and rank of each non-null keyword type.
WITH c AS (SELECT kwt, count(*) AS count FROM impressions WHERE kwt IS NOT NULL GROUP BY kwt)
SELECT kwt, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, kwt ASC) AS INTEGER) AS rank
FROM c
