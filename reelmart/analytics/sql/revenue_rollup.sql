WITH sales AS (
    SELECT p.customer_id, amount, store_id, coalesce(country, '(unknown)') AS country,
           strftime(payment_date, '%Y') AS in_year,
           in_year || '-Q' || quarter(payment_date) AS in_quarter,
           strftime(payment_date, '%Y-%m') AS in_month
    FROM loaded_payments p
    JOIN loaded_rentals USING (rental_id)
    JOIN described_stores USING (store_id)
)
SELECT coalesce(in_month, in_quarter, in_year, 'all') AS period,
       CASE grouping(country, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'country' ELSE 'all' END
           AS place_level,
       coalesce(store_id::VARCHAR, country, 'all') AS place,
       count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM sales
GROUP BY ROLLUP (in_year, in_quarter, in_month), ROLLUP (country, store_id)
HAVING count(*) > 0
