WITH months AS (
    SELECT customer_id, strftime(posted_at, '%Y%m')::INT AS year_month,
           sum(fee)::DECIMAL(22, 2) AS rental_fees, sum(late_days)::DECIMAL(22, 2) AS late_fees,
           sum(paid)::DECIMAL(22, 2) AS paid
    FROM ledger SEMI JOIN rental_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, sum(rental_fees + late_fees - paid)
              OVER (PARTITION BY customer_id ORDER BY year_month)::DECIMAL(22, 2) AS closing_balance
FROM months
