WITH store_days AS (
    SELECT store_id,
           unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
               AS stock_date
    FROM stores
),
copy_days AS (
    SELECT store_id, stock_date, inventory_id, EXISTS (
        FROM rentals r
        WHERE r.inventory_id = i.inventory_id AND rental_date::DATE <= stock_date
          AND coalesce(return_date::DATE, 'infinity') > stock_date
    ) AS is_out
    FROM store_days LEFT JOIN inventory i USING (store_id)
)
SELECT store_id, stock_date, count(inventory_id) FILTER (is_out) AS copies_out,
       count(inventory_id) FILTER (NOT is_out) AS copies_in_stock
FROM copy_days
GROUP BY ALL
