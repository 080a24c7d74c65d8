SELECT DISTINCT * FROM {{normalize_label}}
