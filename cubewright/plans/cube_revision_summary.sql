WITH cells AS (
  SELECT region, alder, civilstand, kon, ar, val, delivery_id, published_at,
         CASE WHEN regexp_full_match(trim(val), '[+-]?[0-9]+') THEN TRY_CAST(trim(val) AS BIGINT) END AS n
  FROM population_cube
  WHERE region IS NOT NULL AND alder IS NOT NULL AND civilstand IS NOT NULL
    AND kon IS NOT NULL AND ar IS NOT NULL AND measure = 'BE0101N1'
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY region, alder, civilstand, kon, ar
                            ORDER BY published_at, delivery_id, val NULLS FIRST) AS rn_first,
         row_number() OVER (PARTITION BY region, alder, civilstand, kon, ar
                            ORDER BY published_at DESC, delivery_id DESC, val DESC NULLS LAST) AS rn_current
  FROM cells
), per_cell AS (
  SELECT region, alder, civilstand, kon, ar,
         max(CASE WHEN rn_first = 1 THEN delivery_id END) AS first_delivery,
         max(CASE WHEN rn_current = 1 THEN delivery_id END) AS current_delivery,
         max(CASE WHEN rn_first = 1 THEN n END) AS first_n,
         max(CASE WHEN rn_current = 1 THEN n END) AS current_n
  FROM ranked
  GROUP BY region, alder, civilstand, kon, ar
)
SELECT region, CAST(ar AS BIGINT) AS ar,
       count(*) AS cells,
       count(*) FILTER (WHERE first_delivery <> current_delivery) AS redelivered_cells,
       count(*) FILTER (WHERE first_delivery <> current_delivery AND first_n IS DISTINCT FROM current_n) AS revised_cells,
       CAST(coalesce(sum(CASE WHEN first_delivery <> current_delivery AND first_n IS DISTINCT FROM current_n
                              THEN abs(current_n - first_n) END), 0) AS BIGINT) AS total_abs_revision
FROM per_cell
GROUP BY region, ar
