SELECT city_id, city_name, country, launch_date
FROM cities_raw
WHERE city_id >= 0
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY launch_date NULLS FIRST, load_seq) = 1
