SELECT customer_id, first_name, last_name, email,
       CASE WHEN active THEN 'active' ELSE 'inactive' END AS customer_status,
       address, city, postal_code, country, store_id, create_date AS date_created
FROM described_customers
