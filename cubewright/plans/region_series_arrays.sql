WITH report AS (
  SELECT region_code, year,
         CAST(sum(CASE WHEN gender_code = 1 THEN total_population ELSE 0 END) AS BIGINT) AS male_population,
         CAST(sum(CASE WHEN gender_code = 2 THEN total_population ELSE 0 END) AS BIGINT) AS female_population
  FROM population_data
  GROUP BY region_code, year
)
SELECT region_code,
       list(year ORDER BY year NULLS FIRST) AS years,
       list(male_population ORDER BY year NULLS FIRST) AS male_population,
       list(female_population ORDER BY year NULLS FIRST) AS female_population
FROM report
GROUP BY region_code
