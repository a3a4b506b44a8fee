WITH texts AS (
    SELECT 'rental_customers' AS table_name, name, value
    FROM (UNPIVOT rental_customers ON first_name, last_name, email)
    UNION ALL
    SELECT 'staff', name, value
    FROM (UNPIVOT staff ON first_name, last_name, email, username, password)
    UNION ALL
    SELECT 'actors', name, value FROM (UNPIVOT actors ON first_name, last_name)
    UNION ALL
    SELECT 'addresses', name, value
    FROM (UNPIVOT addresses ON address, address2, city, country, district, phone, postal_code)
    UNION ALL
    SELECT 'films', name, value FROM (UNPIVOT films ON title, language_name, original_language_name)
),
limits (name, longest) AS (VALUES
    ('first_name', 45), ('last_name', 45), ('email', 50), ('address', 50), ('address2', 50),
    ('city', 50), ('country', 50), ('district', 20), ('phone', 20), ('language_name', 20),
    ('original_language_name', 20), ('postal_code', 10), ('title', 128), ('username', 16),
    ('password', 40)
)
SELECT *, count(*) AS bad_rows
FROM (
    SELECT table_name, name, 'length' FROM texts JOIN limits USING (name)
    WHERE length(value) > longest
    UNION ALL
    SELECT 'payments', 'amount', 'range' FROM payments WHERE abs(amount) > 999.99
    UNION ALL
    SELECT 'films', 'replacement_cost', 'range' FROM films WHERE abs(replacement_cost) > 999.99
    UNION ALL
    SELECT 'films', 'rental_rate', 'range' FROM films WHERE abs(rental_rate) > 99.99
    UNION ALL
    SELECT 'films', 'rental_duration', 'range' FROM films
    WHERE rental_duration NOT BETWEEN 0 AND 255
    UNION ALL
    SELECT 'films', 'length', 'range' FROM films WHERE length NOT BETWEEN 0 AND 65535
    UNION ALL
    SELECT 'films', 'release_year', 'range' FROM films WHERE release_year NOT BETWEEN 1901 AND 2155
    UNION ALL
    SELECT 'films', 'rating', 'member' FROM films
    WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
    UNION ALL
    SELECT 'films', 'special_features', 'member' FROM films
    WHERE NOT list_has_all(
        ['Trailers', 'Commentaries', 'Deleted Scenes', 'Behind the Scenes'], special_features
    )
) faults (table_name, column_name, rule)
GROUP BY ALL
