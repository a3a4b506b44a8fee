SELECT inventory_id, if(count(rental_id) = 1, any_value(r.customer_id), NULL) AS customer_id,
       count(rental_id) AS open_rentals
FROM inventory
LEFT JOIN (FROM rentals WHERE return_date IS NULL) r USING (inventory_id)
GROUP BY inventory_id
