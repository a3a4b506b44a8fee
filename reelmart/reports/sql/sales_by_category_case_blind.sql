-- Stripping accents stands in for the root collation; they agree on Latin letters with accents.
SELECT min(name) AS category, sum(amount)::DECIMAL(22, 2) AS total_sales
FROM payments
JOIN rentals USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN category_entries USING (film_id)
GROUP BY lower(strip_accents(name))
