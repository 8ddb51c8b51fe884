WITH newest AS (
  SELECT region_code, arg_max(load_id, (loaded_at, load_id)) AS load_id
  FROM population_data
  GROUP BY region_code
), latest AS (
  SELECT p.* FROM population_data p JOIN newest n USING (region_code, load_id)
)
SELECT year, gender_code, total_population, region_code, load_id, loaded_at FROM latest
