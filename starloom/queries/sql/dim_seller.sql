SELECT *, surrogate_key(member) AS seller_key FROM {{shared/seller_members}} member
