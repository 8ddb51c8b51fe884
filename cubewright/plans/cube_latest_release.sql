SELECT region, alder, civilstand, kon, ar, measure, val, delivery_id, published_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY region, alder, civilstand, kon, ar, measure
      ORDER BY published_at DESC, delivery_id DESC, val DESC NULLS LAST) AS rn
  FROM population_cube
  WHERE region IS NOT NULL AND alder IS NOT NULL AND civilstand IS NOT NULL
    AND kon IS NOT NULL AND ar IS NOT NULL AND measure IS NOT NULL
)
WHERE rn = 1
