SELECT * FROM (VALUES
    ('Date Dimension', (SELECT count(*) FROM calendar_days)),
    ('Customer Dimension', (SELECT count(*) FROM rental_customers)),
    ('Film Dimension', (SELECT count(*) FROM films)),
    ('Actor Dimension', (SELECT count(*) FROM actors)),
    ('Store Dimension', (SELECT count(*) FROM stores)),
    ('Category Dimension', (SELECT count(DISTINCT category_id) FROM category_entries)),
    ('Rental Facts', (SELECT count(*) FROM loaded_rentals)),
    ('Payment Facts', (SELECT count(*) FROM loaded_payments)),
    ('Film-Actor Facts', (SELECT count(*) FROM known_roles)),
    ('Rental Aggregation', (
        SELECT count(DISTINCT (rental_month, film_id, store_id)) FROM loaded_rentals
        WHERE rental_date::DATE IN (FROM calendar_days)
    )),
    ('Payment Aggregation', (
        SELECT count(DISTINCT (payment_month, customer_id)) FROM loaded_payments
        WHERE payment_date::DATE IN (FROM calendar_days)
    ))
) counts (table_name, row_count)
