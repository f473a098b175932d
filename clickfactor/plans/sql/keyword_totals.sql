-- Daily statistics summed per keyword over days 20260302..20260327.
SELECT keyword_id, sum(scaled_impression) AS impressions, CAST(sum(conversion) AS BIGINT) AS conversions,
       sum(revenue) AS revenue
FROM daily_stats WHERE stats_day BETWEEN 20260302 AND 20260327 GROUP BY keyword_id
