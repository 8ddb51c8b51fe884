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
SELECT CAST(kon AS BIGINT) AS kon, CAST(ar AS BIGINT) AS ar,
       CAST(coalesce(sum(CASE WHEN dataset = 'civilstand' AND civilstand = 'G' THEN value END), 0) AS BIGINT) AS gifta,
       CAST(coalesce(sum(CASE WHEN dataset = 'civilstand' AND civilstand = 'OG' THEN value END), 0) AS BIGINT) AS ogifta,
       CAST(coalesce(sum(CASE WHEN dataset = 'civilstand' AND civilstand = 'SK' THEN value END), 0) AS BIGINT) AS skilda,
       CAST(coalesce(sum(CASE WHEN dataset = 'levande_fodda' THEN value END), 0) AS BIGINT) AS levande_fodda,
       CAST(coalesce(sum(CASE WHEN dataset = 'doda' THEN value END), 0) AS BIGINT) AS doda,
       CAST(coalesce(sum(CASE WHEN dataset = 'folkmangd' THEN value END), 0) AS BIGINT) AS folkmangd
FROM cells
WHERE dataset <> 'civilstand' OR civilstand IN ('G', 'OG', 'SK')
GROUP BY kon, ar
