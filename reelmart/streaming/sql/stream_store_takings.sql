SELECT store_id, date_trunc('hour', payment_date) AS hour_start, count(*) AS payment_count,
       sum(amount)::DECIMAL(22, 2) AS takings, sum(greatest(-amount, 0))::DECIMAL(22, 2) AS refunds
FROM payments
JOIN staff USING (staff_id)
GROUP BY ALL
