SELECT film_id, store_id, inventory_id, count(*) OVER (PARTITION BY film_id, store_id) AS film_count
FROM inventory
ANTI JOIN (FROM rentals WHERE return_date IS NULL) USING (inventory_id)
