WITH newest AS (
  SELECT region_code, arg_max(load_id, (loaded_at, load_id)) AS load_id
  FROM population_data
  GROUP BY region_code
), latest AS (
  SELECT p.* FROM population_data p JOIN newest n USING (region_code, load_id)
)
SELECT year,
       CAST(sum(CASE WHEN gender_code = 1 THEN total_population ELSE 0 END) AS BIGINT) AS male_population,
       CAST(sum(CASE WHEN gender_code = 2 THEN total_population ELSE 0 END) AS BIGINT) AS female_population
FROM latest
GROUP BY year
ORDER BY year NULLS FIRST
