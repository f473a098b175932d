WITH rates AS (
  SELECT kwp, sum(is_keyword_clicked) / count(*) AS rate FROM (SELECT DISTINCT * FROM impressions) GROUP BY kwp
),
cells AS (
  SELECT i.is_keyword_clicked AS clicked, r.rate, [
    {'f': 'browser_id', 'v': browser_id::VARCHAR}, {'f': 'canonical_url_hash', 'v': canonical_url_hash},
    {'f': 'country_code', 'v': country_code}, {'f': 'device_id', 'v': device_id::VARCHAR},
    {'f': 'hour_id', 'v': hour_id::VARCHAR}, {'f': 'kid', 'v': kid::VARCHAR},
    {'f': 'kwd_category_id', 'v': kwd_category_id::VARCHAR}, {'f': 'metro_code', 'v': metro_code::VARCHAR},
    {'f': 'os_id', 'v': os_id::VARCHAR}, {'f': 'url_category_id', 'v': url_category_id::VARCHAR}] AS c
  FROM (SELECT DISTINCT * FROM impressions) i JOIN rates r ON i.kwp IS NOT DISTINCT FROM r.kwp
),
groups AS (
  SELECT c[k].f AS factor_a, c[k].v AS value_a, NULL::VARCHAR AS factor_b, NULL::VARCHAR AS value_b, clicked, rate
  FROM cells, range(1, 11) AS one(k)
  UNION ALL
  SELECT c[k].f, c[k].v, c[l].f, c[l].v, clicked, rate
  FROM cells, range(1, 11) AS one(k), range(1, 11) AS two(l) WHERE k < l
)
SELECT factor_a, value_a, factor_b, value_b, count(*) AS impressions, sum(clicked)::BIGINT AS clicks, sum(rate) AS expected_clicks,
       CASE WHEN sum(rate) <> 0 THEN sum(clicked) / sum(rate) END AS lift
FROM groups GROUP BY ALL HAVING count(*) > 1000
