SELECT *, false AS inserted FROM rental_customers
UNION ALL BY NAME
SELECT * EXCLUDE (seq, changed_at), changed_at AS last_update, true AS inserted
FROM accepted_updates ANTI JOIN rental_customers USING (customer_id)
QUALIFY seq = min(seq) OVER (PARTITION BY customer_id)
