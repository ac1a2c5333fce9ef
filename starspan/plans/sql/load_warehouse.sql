SELECT * EXCLUDE (first_loaded_at, location_valid_from) FROM {{published_stays}}
