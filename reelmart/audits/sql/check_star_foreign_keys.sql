SELECT * FROM (VALUES
    ('fact_rental', 'customer_key', 0),
    ('fact_rental', 'film_key', 0),
    ('fact_rental', 'store_key', 0),
    ('fact_rental', 'rental_date_id', (
        SELECT count(*) FROM loaded_rentals WHERE rental_date::DATE NOT IN (FROM calendar_days)
    )),
    ('fact_rental', 'return_date_id', (
        SELECT count(return_date) FROM loaded_rentals
        WHERE return_date::DATE NOT IN (FROM calendar_days)
    )),
    ('fact_payment', 'customer_key', 0),
    ('fact_payment', 'rental_key', 0),
    ('fact_payment', 'payment_date_id', (
        SELECT count(*) FROM loaded_payments WHERE payment_date::DATE NOT IN (FROM calendar_days)
    )),
    ('fact_film_actor', 'film_key', 0),
    ('fact_film_actor', 'actor_key', 0),
    ('agg_rental_by_film_store_month', 'film_key', 0),
    ('agg_rental_by_film_store_month', 'store_key', 0),
    ('agg_payment_by_customer_month', 'customer_key', 0)
) findings (table_name, column_name, orphan_rows)
