WITH counted AS (
  SELECT region, kon, ar, civilstand,
         CASE WHEN regexp_full_match(trim(val), '[+-]?[0-9]+') THEN TRY_CAST(trim(val) AS BIGINT) END AS n
  FROM population_cube
  WHERE measure = 'BE0101N1' AND civilstand IN ('G', 'OG', 'SK')
    AND region IS NOT NULL AND kon IS NOT NULL AND ar IS NOT NULL
)
SELECT region, kon, ar,
       avg(CASE WHEN civilstand = 'G' THEN n END) AS "G",
       avg(CASE WHEN civilstand = 'OG' THEN n END) AS "OG",
       avg(CASE WHEN civilstand = 'SK' THEN n END) AS "SK"
FROM counted
GROUP BY region, kon, ar
