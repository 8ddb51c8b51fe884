SELECT year,
       CAST(sum(CASE WHEN gender_code = 1 THEN total_population ELSE 0 END) AS BIGINT) AS male_population,
       CAST(sum(CASE WHEN gender_code = 2 THEN total_population ELSE 0 END) AS BIGINT) AS female_population
FROM population_data
GROUP BY year
ORDER BY year NULLS FIRST
