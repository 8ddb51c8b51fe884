WITH chosen AS (
  SELECT request_id, response_id, dataset,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM cube_responses
    WHERE status = 200
  )
  WHERE rn = 1
), raw_cells AS (
  SELECT request_id, response_id, dataset,
         unnest(from_json(json_extract(body, '$.data'), '[{"key":["VARCHAR"],"values":["VARCHAR"]}]')) AS cell
  FROM chosen
), cells AS (
  SELECT c.request_id, c.response_id, c.dataset,
         c.cell.key[list_position(s.key_names, 'region')] AS region,
         c.cell.key[list_position(s.key_names, 'civilstand')] AS civilstand,
         c.cell.key[list_position(s.key_names, 'kon')] AS kon,
         c.cell.key[list_position(s.key_names, 'ar')] AS ar,
         CAST(trim(c.cell.values[1]) AS BIGINT) AS value
  FROM raw_cells c JOIN dataset_specs s USING (dataset)
), api AS (
  SELECT region, kon, ar, CAST(sum(value) AS BIGINT) AS api_population, true AS in_api
  FROM cells WHERE dataset = 'folkmangd' GROUP BY region, kon, ar
), current_counts AS (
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
, cube AS (
  SELECT region, kon, ar, CAST(sum(n) AS BIGINT) AS cube_population, true AS in_cube
  FROM current_counts GROUP BY region, kon, ar
)
SELECT region, CAST(kon AS BIGINT) AS kon, CAST(ar AS BIGINT) AS ar, api_population, cube_population,
       api_population - cube_population AS difference,
       CASE WHEN in_cube IS NULL THEN 'api_only'
            WHEN in_api IS NULL THEN 'cube_only'
            WHEN api_population IS NOT DISTINCT FROM cube_population THEN 'match'
            ELSE 'differs' END AS status
FROM api FULL JOIN cube USING (region, kon, ar)
