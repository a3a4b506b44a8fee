WITH days_out AS (
    SELECT DISTINCT inventory_id, unnest(range(
        greatest(rental_date::DATE, '2024-01-01'), least(return_date::DATE, '2025-01-01'),
        INTERVAL 1 DAY
    )) AS stock_date
    FROM rentals
),
shelf_days AS (
    SELECT film_id, store_id, stock_date, count(*) AS copies_out
    FROM days_out JOIN inventory USING (inventory_id)
    GROUP BY ALL
)
SELECT film_id, store_id, copies, coalesce(sum(copies_out), 0)::BIGINT AS copy_days_out,
       count(*) FILTER (copies_out = copies) AS sold_out_days,
       copy_days_out / (366 * copies) AS utilization
FROM (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL)
LEFT JOIN shelf_days USING (film_id, store_id)
GROUP BY film_id, store_id, copies
