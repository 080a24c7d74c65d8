SELECT customer_unique_id AS person_id, customer_city AS city, customer_state AS state FROM shop_customers
