SELECT *, surrogate_key(member) AS product_key FROM {{shared/product_members}} member
