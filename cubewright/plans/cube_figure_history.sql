WITH vals AS (
  SELECT region, alder, civilstand, kon, ar, measure, published_at, delivery_id,
         arg_max(val, encode(val)) AS val
  FROM population_cube
  WHERE region IS NOT NULL AND alder IS NOT NULL AND civilstand IS NOT NULL
    AND kon IS NOT NULL AND ar IS NOT NULL AND measure IS NOT NULL
  GROUP BY ALL
), releases AS (
  SELECT region, alder, civilstand, kon, ar, measure, published_at, delivery_id,
         CASE WHEN regexp_full_match(trim(val, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(val, ' ') AS BIGINT) END AS figure
  FROM vals
  QUALIFY row_number() OVER (PARTITION BY region, alder, civilstand, kon, ar, measure, published_at ORDER BY delivery_id DESC) = 1
), changes AS (
  SELECT * FROM releases
  WINDOW w AS (PARTITION BY region, alder, civilstand, kon, ar, measure ORDER BY published_at)
  QUALIFY row_number() OVER w = 1 OR figure IS DISTINCT FROM lag(figure) OVER w
)
SELECT region, alder, civilstand, kon, ar, measure, figure, delivery_id, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY region, alder, civilstand, kon, ar, measure ORDER BY published_at) AS valid_to
FROM changes
