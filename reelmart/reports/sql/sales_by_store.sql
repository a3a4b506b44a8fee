SELECT city || ',' || country AS store, manager_name AS manager,
       sum(amount)::DECIMAL(22, 2) AS total_sales
FROM payments
JOIN rentals USING (rental_id)
JOIN inventory USING (inventory_id)
JOIN described_stores USING (store_id)
WHERE city IS NOT NULL AND country IS NOT NULL AND manager_name IS NOT NULL
GROUP BY store_id, city, country, manager_name
