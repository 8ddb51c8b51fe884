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
), status_wide AS (
  SELECT region, kon, ar,
         avg(CASE WHEN civilstand = 'G' THEN value END) AS gifta,
         avg(CASE WHEN civilstand = 'OG' THEN value END) AS ogifta,
         avg(CASE WHEN civilstand = 'SK' THEN value END) AS skilda
  FROM cells
  WHERE dataset = 'civilstand' AND civilstand IN ('G', 'OG', 'SK')
  GROUP BY region, kon, ar
), births AS (
  SELECT region, kon, ar, value AS levande_fodda FROM cells WHERE dataset = 'levande_fodda'
), deaths AS (
  SELECT region, kon, ar, value AS doda FROM cells WHERE dataset = 'doda'
), totals AS (
  SELECT region, kon, ar, value AS folkmangd FROM cells WHERE dataset = 'folkmangd'
), merged AS (
  SELECT * FROM status_wide
  FULL JOIN births USING (region, kon, ar)
  FULL JOIN deaths USING (region, kon, ar)
  FULL JOIN totals USING (region, kon, ar)
), panel AS (
  SELECT region, CAST(kon AS BIGINT) AS kon, CAST(ar AS BIGINT) AS ar,
         CAST(trunc(coalesce(gifta, 0)) AS BIGINT) AS gifta,
         CAST(trunc(coalesce(ogifta, 0)) AS BIGINT) AS ogifta,
         CAST(trunc(coalesce(skilda, 0)) AS BIGINT) AS skilda,
         coalesce(levande_fodda, 0) AS levande_fodda,
         coalesce(doda, 0) AS doda,
         coalesce(folkmangd, 0) AS folkmangd
  FROM merged
)
SELECT * FROM panel
