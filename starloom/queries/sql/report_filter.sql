SELECT * FROM {{star_join}} WHERE year = 2018 AND category <> 'N/A'
