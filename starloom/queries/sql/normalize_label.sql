SELECT product_id,
       coalesce(nullif(array_to_string(
           [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(replace(product_category_name_english, '_', ' '), '\pL+|\PL+')],
           ''), ''), 'N/A') AS category
FROM {{translation_lookup}}
