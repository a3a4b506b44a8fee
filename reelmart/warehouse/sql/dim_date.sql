SELECT strftime(full_date, '%Y%m%d')::INT AS date_id, full_date,
       day(full_date)::INT AS date_day, month(full_date)::INT AS date_month,
       quarter(full_date)::INT AS date_quarter, year(full_date)::INT AS date_year,
       strftime(full_date, '%A') AS day_name, strftime(full_date, '%B') AS month_name,
       isodow(full_date) >= 6 AS is_weekend
FROM calendar_days
