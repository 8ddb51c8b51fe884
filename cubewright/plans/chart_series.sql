WITH report AS (
  SELECT year,
       CAST(sum(CASE WHEN gender_code = 1 THEN total_population ELSE 0 END) AS BIGINT) AS male_population,
       CAST(sum(CASE WHEN gender_code = 2 THEN total_population ELSE 0 END) AS BIGINT) AS female_population
  FROM population_data
  GROUP BY year
)
SELECT year, series, population FROM (
  SELECT year, 'Male Population' AS series, male_population AS population FROM report
  UNION ALL
  SELECT year, 'Female Population' AS series, female_population AS population FROM report
)
ORDER BY series, year NULLS FIRST
