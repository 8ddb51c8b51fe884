SELECT year, gender_code, total_population, region_code, load_id, loaded_at FROM population_data
