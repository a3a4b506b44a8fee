SELECT release_no, payment_month AS year_month, count(*) AS payment_count,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM (SELECT *, unnest([4, 5]) AS release_no FROM loaded_payments)
WHERE release_no = 5 OR last_update < '2024-12-01'
GROUP BY ALL
