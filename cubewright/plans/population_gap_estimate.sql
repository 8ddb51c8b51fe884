WITH usable AS (
  SELECT region, alder, civilstand, CAST(kon AS BIGINT) AS kon, CAST(ar AS BIGINT) AS ar, val, published_at, delivery_id
  FROM population_cube
  WHERE measure = 'BE0101N1' AND alder IS NOT NULL AND civilstand IN ('OG', 'G', 'SK', 'ÄNKL') AND kon IN ('1', '2')
    AND regexp_full_match(ar, '[0-9]{4}')
), latest AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (
    PARTITION BY region, alder, civilstand, kon, ar ORDER BY published_at DESC, delivery_id DESC, encode(val) DESC NULLS LAST) = 1
), known AS (
  SELECT region, alder, civilstand, kon, ar, CAST(trim(val, ' ') AS BIGINT) AS n
  FROM latest WHERE regexp_full_match(trim(val, ' '), '[+-]?[0-9]+')
), years AS (
  SELECT unnest(range(lo, hi + 1)) AS ar FROM (SELECT min(ar) AS lo, max(ar) AS hi FROM usable)
), every_year AS (
  SELECT s.*, y.ar, k.n,
         last_value(k.ar IGNORE NULLS) OVER past AS y0, last_value(k.n IGNORE NULLS) OVER past AS n0,
         first_value(k.ar IGNORE NULLS) OVER future AS y1, first_value(k.n IGNORE NULLS) OVER future AS n1
  FROM (SELECT DISTINCT region, alder, civilstand, kon FROM known) s
  CROSS JOIN years y
  LEFT JOIN known k USING (region, alder, civilstand, kon, ar)
  WINDOW past AS (PARTITION BY s.region, s.alder, s.civilstand, s.kon ORDER BY y.ar ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS (PARTITION BY s.region, s.alder, s.civilstand, s.kon ORDER BY y.ar ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT region, kon, ar,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS reported,
       coalesce(sum(CASE WHEN n IS NULL THEN coalesce(n0 + CAST(n1 - n0 AS DOUBLE) * (ar - y0) / (y1 - y0), n0, n1) END), 0) AS estimated,
       count(*) - count(n) AS gaps
FROM every_year
GROUP BY region, kon, ar
