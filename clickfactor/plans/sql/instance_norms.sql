-- Per encoded row: 1 / sum of squared node values (NULL without nodes or for a zero sum).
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
), dict AS (
  SELECT field, CAST(field_id AS INTEGER) AS field_id, value,
         CAST(row_number() OVER (ORDER BY field_id, value NULLS FIRST) - 1 AS BIGINT) AS feature_id,
         field IN ('kwd_qual', 'url_qual') AS is_numeric
  FROM (SELECT 'canonical_url_hash' AS field, 0 AS field_id, CAST(canonical_url_hash AS VARCHAR) AS value FROM rows WHERE canonical_url_hash IS NOT NULL
  UNION SELECT 'country_code' AS field, 1 AS field_id, CAST(country_code AS VARCHAR) AS value FROM rows WHERE country_code IS NOT NULL
  UNION SELECT 'kid' AS field, 2 AS field_id, CAST(kid AS VARCHAR) AS value FROM rows WHERE kid IS NOT NULL
  UNION SELECT 'kwd_category_id' AS field, 3 AS field_id, CAST(kwd_category_id AS VARCHAR) AS value FROM rows WHERE kwd_category_id IS NOT NULL
  UNION SELECT 'kwd_qual' AS field, 4 AS field_id, CAST(NULL AS VARCHAR) AS value
  UNION SELECT 'kwp' AS field, 5 AS field_id, CAST(kwp AS VARCHAR) AS value FROM rows WHERE kwp IS NOT NULL
  UNION SELECT 'os_id' AS field, 6 AS field_id, CAST(os_id AS VARCHAR) AS value FROM rows WHERE os_id IS NOT NULL
  UNION SELECT 'referer' AS field, 7 AS field_id, CAST(referer AS VARCHAR) AS value FROM rows WHERE referer IS NOT NULL
  UNION SELECT 'url_category_id' AS field, 8 AS field_id, CAST(url_category_id AS VARCHAR) AS value FROM rows WHERE url_category_id IS NOT NULL
  UNION SELECT 'url_qual' AS field, 9 AS field_id, CAST(NULL AS VARCHAR) AS value) v
), enc AS (
  SELECT rows.*, list_filter([
    CASE WHEN canonical_url_hash IS NOT NULL THEN {'field': CAST(0 AS INTEGER), 'feature': d0.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN country_code IS NOT NULL THEN {'field': CAST(1 AS INTEGER), 'feature': d1.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN kid IS NOT NULL THEN {'field': CAST(2 AS INTEGER), 'feature': d2.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN kwd_category_id IS NOT NULL THEN {'field': CAST(3 AS INTEGER), 'feature': d3.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN kwd_qual IS NOT NULL THEN {'field': CAST(4 AS INTEGER), 'feature': (SELECT feature_id FROM dict WHERE field_id = 4), 'value': CAST(kwd_qual AS DOUBLE)} END,
    CASE WHEN kwp IS NOT NULL THEN {'field': CAST(5 AS INTEGER), 'feature': d5.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN os_id IS NOT NULL THEN {'field': CAST(6 AS INTEGER), 'feature': d6.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN referer IS NOT NULL THEN {'field': CAST(7 AS INTEGER), 'feature': d7.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN url_category_id IS NOT NULL THEN {'field': CAST(8 AS INTEGER), 'feature': d8.feature_id, 'value': CAST(1.0 AS DOUBLE)} END,
    CASE WHEN url_qual IS NOT NULL THEN {'field': CAST(9 AS INTEGER), 'feature': (SELECT feature_id FROM dict WHERE field_id = 9), 'value': CAST(url_qual AS DOUBLE)} END], lambda x: x IS NOT NULL) AS nodes
  FROM rows
LEFT JOIN dict d0 ON d0.field_id = 0 AND d0.value = CAST(rows.canonical_url_hash AS VARCHAR)
LEFT JOIN dict d1 ON d1.field_id = 1 AND d1.value = CAST(rows.country_code AS VARCHAR)
LEFT JOIN dict d2 ON d2.field_id = 2 AND d2.value = CAST(rows.kid AS VARCHAR)
LEFT JOIN dict d3 ON d3.field_id = 3 AND d3.value = CAST(rows.kwd_category_id AS VARCHAR)
LEFT JOIN dict d5 ON d5.field_id = 5 AND d5.value = CAST(rows.kwp AS VARCHAR)
LEFT JOIN dict d6 ON d6.field_id = 6 AND d6.value = CAST(rows.os_id AS VARCHAR)
LEFT JOIN dict d7 ON d7.field_id = 7 AND d7.value = CAST(rows.referer AS VARCHAR)
LEFT JOIN dict d8 ON d8.field_id = 8 AND d8.value = CAST(rows.url_category_id AS VARCHAR)
)
SELECT view_id, kwp, kid,
       CASE WHEN list_sum(list_transform(nodes, lambda x: x.value * x.value)) > 0
            THEN 1 / list_sum(list_transform(nodes, lambda x: x.value * x.value)) END AS r
FROM enc
