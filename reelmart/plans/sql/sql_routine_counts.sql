WITH copies AS (
    SELECT *, inventory_id IN (SELECT inventory_id FROM rentals WHERE return_date IS NULL) AS lent
    FROM inventory
),
spending AS (
    SELECT strftime(payment_date, '%Y%m')::INT AS year_month, customer_id,
           count(*) > 4 AND sum(amount) > 12 AS rewarded
    FROM payments GROUP BY ALL
)
SELECT 'film_in_stock' AS routine, film_id, store_id, NULL::INT AS year_month,
       count(*) FILTER (NOT lent) AS result_count
FROM copies GROUP BY film_id, store_id
UNION ALL
SELECT 'film_not_in_stock', film_id, store_id, NULL, count(*) FILTER (lent)
FROM copies GROUP BY film_id, store_id
UNION ALL
SELECT 'rewards_report', NULL, NULL, year_month, count(*) FILTER (rewarded)
FROM spending GROUP BY year_month
