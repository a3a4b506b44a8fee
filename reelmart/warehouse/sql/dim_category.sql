SELECT category_id, min(name) AS category_name
FROM category_entries
WHERE category_id IS NOT NULL
GROUP BY category_id
