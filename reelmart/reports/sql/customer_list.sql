SELECT customer_id AS id, customer_name AS name, address, postal_code AS zip_code, phone, city,
       country, CASE WHEN active THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM described_customers
WHERE city IS NOT NULL AND country IS NOT NULL
