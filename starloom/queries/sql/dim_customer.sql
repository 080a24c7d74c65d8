SELECT *, surrogate_key(member) AS customer_key FROM {{shared/customer_members}} member
