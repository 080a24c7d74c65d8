SELECT *, surrogate_key(member) AS member_key FROM {{distinct_rows}} member
