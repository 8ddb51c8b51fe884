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
)
SELECT dataset,
       CASE civilstand WHEN 'G' THEN 'gifta' WHEN 'OG' THEN 'ogifta' WHEN 'SK' THEN 'skilda' END AS measure,
       region, kon, ar, avg(value) AS value
FROM cells
WHERE dataset = 'civilstand' AND civilstand IN ('G', 'OG', 'SK')
GROUP BY dataset, civilstand, region, kon, ar
UNION ALL
SELECT dataset, dataset AS measure, region, kon, ar, CAST(value AS DOUBLE) AS value
FROM cells
WHERE dataset <> 'civilstand'
