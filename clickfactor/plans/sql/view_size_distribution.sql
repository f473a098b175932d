-- Number of views per view size.
SELECT n, count(*) AS views
FROM (SELECT view_id, count(*) AS n FROM impressions WHERE view_id IS NOT NULL GROUP BY 1) GROUP BY n
