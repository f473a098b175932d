-- Dictionary fitted on rows before 2026-03-15, extended with all rows; old ids kept.
WITH valid AS (
  SELECT c.* FROM ad_clicks c JOIN click_status s ON c.click_status = s.status
  WHERE s.is_spam IN (0, 2) AND s.type IN ('Click', 'click') AND NOT coalesce(c.audit_spam_flag, false)
), clicked AS (
  SELECT DISTINCT view_id, keyword_id FROM valid WHERE view_id IS NOT NULL AND keyword_id IS NOT NULL
), lab AS (
  SELECT f.*, CASE WHEN c.view_id IS NOT NULL THEN 1 ELSE 0 END AS label
  FROM (SELECT DISTINCT * FROM impressions WHERE view_id IS NOT NULL) f
  LEFT JOIN clicked c ON c.view_id = f.view_id AND c.keyword_id = f.kid
), kq AS (
  SELECT keyword_id, CASE WHEN sum(scaled_impression) <> 0 THEN sum(revenue) / sum(scaled_impression) END AS kwd_qual
  FROM daily_stats GROUP BY 1
), uq AS (
  SELECT canonical_hash, CASE WHEN sum(scaled_impression) <> 0 THEN sum(revenue) / sum(scaled_impression) END AS url_qual
  FROM daily_stats GROUP BY 1
), rows AS (
  SELECT lab.*, kq.kwd_qual, uq.url_qual FROM lab
  LEFT JOIN kq ON kq.keyword_id = lab.kid LEFT JOIN uq ON uq.canonical_hash = lab.canonical_url_hash
), early AS (SELECT * FROM rows WHERE ts < 2026031500), d0 AS (
  SELECT field, CAST(field_id AS INTEGER) AS field_id, value,
         CAST(row_number() OVER (ORDER BY field_id, value NULLS FIRST) - 1 AS BIGINT) AS feature_id
  FROM (SELECT 'canonical_url_hash' AS field, 0 AS field_id, CAST(canonical_url_hash AS VARCHAR) AS value FROM early WHERE canonical_url_hash IS NOT NULL
  UNION SELECT 'country_code' AS field, 1 AS field_id, CAST(country_code AS VARCHAR) AS value FROM early WHERE country_code IS NOT NULL
  UNION SELECT 'kid' AS field, 2 AS field_id, CAST(kid AS VARCHAR) AS value FROM early WHERE kid IS NOT NULL
  UNION SELECT 'kwd_category_id' AS field, 3 AS field_id, CAST(kwd_category_id AS VARCHAR) AS value FROM early WHERE kwd_category_id IS NOT NULL
  UNION SELECT 'kwd_qual' AS field, 4 AS field_id, CAST(NULL AS VARCHAR) AS value
  UNION SELECT 'kwp' AS field, 5 AS field_id, CAST(kwp AS VARCHAR) AS value FROM early WHERE kwp IS NOT NULL
  UNION SELECT 'os_id' AS field, 6 AS field_id, CAST(os_id AS VARCHAR) AS value FROM early WHERE os_id IS NOT NULL
  UNION SELECT 'referer' AS field, 7 AS field_id, CAST(referer AS VARCHAR) AS value FROM early WHERE referer IS NOT NULL
  UNION SELECT 'url_category_id' AS field, 8 AS field_id, CAST(url_category_id AS VARCHAR) AS value FROM early WHERE url_category_id IS NOT NULL
  UNION SELECT 'url_qual' AS field, 9 AS field_id, CAST(NULL AS VARCHAR) AS value) v
), allv AS (SELECT 'canonical_url_hash' AS field, 0 AS field_id, CAST(canonical_url_hash AS VARCHAR) AS value FROM rows WHERE canonical_url_hash IS NOT NULL
  UNION SELECT 'country_code' AS field, 1 AS field_id, CAST(country_code AS VARCHAR) AS value FROM rows WHERE country_code IS NOT NULL
  UNION SELECT 'kid' AS field, 2 AS field_id, CAST(kid AS VARCHAR) AS value FROM rows WHERE kid IS NOT NULL
  UNION SELECT 'kwd_category_id' AS field, 3 AS field_id, CAST(kwd_category_id AS VARCHAR) AS value FROM rows WHERE kwd_category_id IS NOT NULL
  UNION SELECT 'kwd_qual' AS field, 4 AS field_id, CAST(NULL AS VARCHAR) AS value
  UNION SELECT 'kwp' AS field, 5 AS field_id, CAST(kwp AS VARCHAR) AS value FROM rows WHERE kwp IS NOT NULL
  UNION SELECT 'os_id' AS field, 6 AS field_id, CAST(os_id AS VARCHAR) AS value FROM rows WHERE os_id IS NOT NULL
  UNION SELECT 'referer' AS field, 7 AS field_id, CAST(referer AS VARCHAR) AS value FROM rows WHERE referer IS NOT NULL
  UNION SELECT 'url_category_id' AS field, 8 AS field_id, CAST(url_category_id AS VARCHAR) AS value FROM rows WHERE url_category_id IS NOT NULL
  UNION SELECT 'url_qual' AS field, 9 AS field_id, CAST(NULL AS VARCHAR) AS value),
added AS (
  SELECT a.field, CAST(a.field_id AS INTEGER) AS field_id, a.value,
         CAST((SELECT count(*) FROM d0) + row_number() OVER (ORDER BY a.field_id, a.value NULLS FIRST) - 1 AS BIGINT) AS feature_id
  FROM allv a WHERE NOT EXISTS (SELECT 1 FROM d0 WHERE d0.field_id = a.field_id AND d0.value IS NOT DISTINCT FROM a.value)
)
SELECT * FROM d0 UNION ALL SELECT * FROM added
