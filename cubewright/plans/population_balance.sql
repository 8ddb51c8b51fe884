WITH chosen AS (
  SELECT response_id, fetched_at, dataset, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM cube_responses
  WHERE status = 200 AND dataset IN ('folkmangd', 'levande_fodda', 'doda')
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
), parsed AS (
  SELECT *, from_json(json_extract(body, '$.data'), '[{"key":["VARCHAR"],"values":["VARCHAR"]}]') AS data FROM chosen
), raw_cells AS (
  SELECT dataset, fetched_at, response_id, unnest(data) AS cell, generate_subscripts(data, 1) AS place FROM parsed
), cells AS (
  SELECT c.dataset,
         c.cell.key[list_position(s.key_names, 'region')] AS region,
         CAST(c.cell.key[list_position(s.key_names, 'kon')] AS BIGINT) AS kon,
         CAST(c.cell.key[list_position(s.key_names, 'ar')] AS BIGINT) AS ar,
         CAST(trim(c.cell.values[1]) AS BIGINT) AS value
  FROM raw_cells c JOIN dataset_specs s USING (dataset)
  QUALIFY row_number() OVER (PARTITION BY c.dataset, region, kon, ar ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
)
SELECT p.region, p.kon, p.ar, p.value AS population, p.value - q.value AS change, b.value AS births, d.value AS deaths,
       b.value - d.value AS natural_increase, (p.value - q.value) - (b.value - d.value) AS net_migration
FROM (FROM cells WHERE dataset = 'folkmangd') p
LEFT JOIN (FROM cells WHERE dataset = 'folkmangd') q ON q.region = p.region AND q.kon = p.kon AND q.ar = p.ar - 1
LEFT JOIN (FROM cells WHERE dataset = 'levande_fodda') b ON b.region = p.region AND b.kon = p.kon AND b.ar = p.ar
LEFT JOIN (FROM cells WHERE dataset = 'doda') d ON d.region = p.region AND d.kon = p.kon AND d.ar = p.ar
