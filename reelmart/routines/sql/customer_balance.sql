SELECT customer_id,
       coalesce(sum(fee), 0)::DECIMAL(22, 2) AS rental_fees,
       coalesce(sum(late_days), 0)::DECIMAL(22, 2) AS late_fees,
       coalesce(sum(entry.paid), 0)::DECIMAL(22, 2) AS paid,
       coalesce(sum(fee + late_days - entry.paid), 0)::DECIMAL(22, 2) AS balance
FROM rental_customers
LEFT JOIN (FROM ledger WHERE posted_at <= '2024-06-30 23:59:59') entry USING (customer_id)
GROUP BY customer_id
