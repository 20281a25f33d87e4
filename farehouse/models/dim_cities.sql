SELECT * FROM stg_cities
