WITH balances AS (
    SELECT customer_id, sum(fee + late_days - paid) AS balance FROM ledger
    WHERE posted_at <= '2024-06-30 23:59:59'
    GROUP BY ALL
)
SELECT country, CASE WHEN active THEN 'active' ELSE '' END AS notes, count(*) AS customers,
       count(*) FILTER (balance > 0) AS debtors,
       coalesce(sum(balance), 0)::DECIMAL(22, 2) AS total_balance
FROM described_customers
LEFT JOIN balances USING (customer_id)
WHERE city IS NOT NULL AND country IS NOT NULL
GROUP BY ALL
