SELECT s.*, c.customer_city, c.customer_state, c.zip_prefix AS customer_zip, c AS customer_member
FROM {{shared/sales}} s JOIN {{shared/customer_members}} c ON s.customer_unique_id = c.customer_unique_id
