WITH newest AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (FROM rental_customers UNION ALL BY NAME FROM accepted_updates)
    ORDER BY seq DESC NULLS LAST
)
SELECT customer_id, first_name, last_name, email,
       CASE WHEN active THEN 'active' ELSE 'inactive' END AS customer_status,
       address, city, postal_code, country, store_id, create_date AS date_created,
       customer_id NOT IN (SELECT customer_id FROM rental_customers) AS is_new
FROM newest
LEFT JOIN addresses USING (address_id)
