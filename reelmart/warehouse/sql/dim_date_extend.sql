WITH fact_days AS (
    SELECT unnest([rental_date, return_date])::DATE AS fact_day FROM rentals
    UNION ALL
    SELECT payment_date::DATE FROM payments
),
all_days AS (
    SELECT unnest(generate_series(min(fact_day), max(fact_day), INTERVAL 1 DAY))::DATE AS full_date
    FROM fact_days
)
SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date,
       day(full_date)::INT AS date_day, month(full_date)::INT AS date_month,
       quarter(full_date)::INT AS date_quarter, year(full_date)::INT AS date_year,
       strftime(full_date, '%A') AS day_name, strftime(full_date, '%B') AS month_name,
       isodow(full_date) >= 6 AS is_weekend,
       full_date NOT IN (FROM calendar_days) AS added
FROM all_days
