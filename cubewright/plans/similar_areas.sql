WITH latest AS (
  SELECT region, alder, civilstand, kon, ar, val
  FROM population_cube
  WHERE measure = 'BE0101N1' AND region IS NOT NULL AND alder IS NOT NULL AND civilstand IS NOT NULL AND kon IS NOT NULL AND ar IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY region, alder, civilstand, kon, ar ORDER BY published_at DESC, delivery_id DESC, encode(val) DESC NULLS LAST) = 1
), people AS (
  SELECT region, alder, civilstand, kon, ar, CAST(trim(val, ' ') AS HUGEINT) AS n
  FROM latest WHERE regexp_full_match(trim(val, ' '), '[+-]?[0-9]+') AND regexp_full_match(alder, '[0-9]|[1-9][0-9]|100\+')
), last_year AS (
  SELECT region, alder, kon, sum(n) AS n
  FROM people
  WHERE n > 0 AND kon IN ('1', '2') AND regexp_full_match(ar, '[0-9]{4}')
    AND ar = (SELECT max(ar) FROM people WHERE n > 0 AND kon IN ('1', '2') AND regexp_full_match(ar, '[0-9]{4}'))
  GROUP BY region, alder, kon
), shares AS (
  SELECT region, alder, kon, n / CAST(sum(n) OVER (PARTITION BY region) AS DOUBLE) AS share FROM last_year
), regions AS (
  SELECT DISTINCT region FROM shares
), common AS (
  SELECT a.region, b.region AS similar_region, sum(least(a.share, b.share)) AS shared
  FROM shares a JOIN shares b ON a.alder = b.alder AND a.kon = b.kon AND a.region <> b.region
  GROUP BY a.region, b.region
), distances AS (
  SELECT a.region, b.region AS similar_region, round(1 - coalesce(shared, 0), 9) AS distance
  FROM regions a JOIN regions b ON a.region <> b.region
  LEFT JOIN common c ON c.region = a.region AND c.similar_region = b.region
)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY distance, similar_region) AS INTEGER) AS rank, similar_region, distance
FROM distances
QUALIFY rank <= 10
