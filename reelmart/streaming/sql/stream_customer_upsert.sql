SELECT DISTINCT ON (customer_id) * EXCLUDE (last_update, changed_at) RENAME (seq AS last_seq)
FROM (FROM rental_customers UNION ALL BY NAME FROM accepted_updates)
ORDER BY seq DESC NULLS LAST
