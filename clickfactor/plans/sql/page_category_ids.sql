-- Each page's category name (mapped, else logged) and the largest taxonomy id of that name.
WITH names AS (SELECT DISTINCT category_id, category_name FROM categories),
pages AS (SELECT DISTINCT canonical_url_hash, url_category_id FROM impressions),
mapped AS (SELECT DISTINCT canonical_url_hash, url_category_id FROM url_categories WHERE url_category_id IS NOT NULL),
r AS (SELECT p.canonical_url_hash, p.url_category_id AS logged_category_id, n.category_name AS url_category
      FROM pages p JOIN mapped m ON m.canonical_url_hash = p.canonical_url_hash
      LEFT JOIN names n ON n.category_id = m.url_category_id
      UNION ALL
      SELECT p.canonical_url_hash, p.url_category_id, n.category_name FROM pages p
      LEFT JOIN names n ON n.category_id = p.url_category_id
      WHERE NOT EXISTS (SELECT 1 FROM mapped m WHERE m.canonical_url_hash = p.canonical_url_hash)),
d AS (SELECT DISTINCT * FROM r),
ids AS (SELECT category_name, max(category_id) AS id FROM categories GROUP BY 1)
SELECT d.canonical_url_hash, d.logged_category_id, d.url_category, ids.id AS url_category_id_resolved
FROM d LEFT JOIN ids ON ids.category_name = d.url_category
