WITH current_counts AS (
  SELECT region, alder, civilstand, kon, ar,
         CASE WHEN regexp_full_match(trim(val), '[+-]?[0-9]+') THEN TRY_CAST(trim(val) AS BIGINT) END AS n
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY region, alder, civilstand, kon, ar, measure
        ORDER BY published_at DESC, delivery_id DESC, val DESC NULLS LAST) AS rn
    FROM population_cube
    WHERE region IS NOT NULL AND alder IS NOT NULL AND civilstand IS NOT NULL
      AND kon IS NOT NULL AND ar IS NOT NULL AND measure = 'BE0101N1'
  )
  WHERE rn = 1
)
SELECT kon, ar, CAST(sum(n) AS BIGINT) AS folkmangd
FROM current_counts
WHERE kon IN ('1', '2')
GROUP BY kon, ar
