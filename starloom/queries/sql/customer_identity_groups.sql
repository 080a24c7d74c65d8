WITH RECURSIVE links AS (
    SELECT * FROM (SELECT customer_id, customer_unique_id AS person FROM shop_customers
                   UNION SELECT customer_id, customer_unique_id FROM shop_customer_changes)
    WHERE customer_id IS NOT NULL AND person IS NOT NULL
), reach AS (
    SELECT person, person AS other FROM links
    UNION
    SELECT r.person, b.person
    FROM reach r JOIN links a ON r.other = a.person JOIN links b ON a.customer_id = b.customer_id
), members AS (SELECT person, min(other) AS group_id FROM reach GROUP BY person),
sizes AS (
    SELECT group_id, count(DISTINCT person) AS person_count, count(DISTINCT customer_id) AS account_count
    FROM members JOIN links USING (person) GROUP BY group_id
)
SELECT person AS customer_unique_id, group_id, person_count, account_count FROM members JOIN sizes USING (group_id)
