WITH sorted AS (
    SELECT strftime(payment_date, '%Y%m')::INT AS year_month, amount,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM rental_customers) THEN 'unknown'
                WHEN payment_date::DATE NOT IN (FROM calendar_days) THEN 'outside'
                WHEN rental_id IN (SELECT rental_id FROM loaded_rentals) THEN 'rental'
                ELSE 'other' END AS fate
    FROM payments
)
SELECT year_month, count(*) AS payment_count, sum(amount)::DECIMAL(22, 2) AS source_amount,
       sum(if(fate = 'unknown', amount, 0))::DECIMAL(22, 2) AS unknown_customer_amount,
       sum(if(fate = 'outside', amount, 0))::DECIMAL(22, 2) AS outside_calendar_amount,
       sum(if(fate = 'rental', amount, 0))::DECIMAL(22, 2) AS rental_amount,
       sum(if(fate = 'other', amount, 0))::DECIMAL(22, 2) AS other_amount
FROM sorted
GROUP BY year_month
