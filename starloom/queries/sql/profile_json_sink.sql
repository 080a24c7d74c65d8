SELECT * FROM {{profile_table}}
