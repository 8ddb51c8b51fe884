WITH chosen AS (
  SELECT response_id, fetched_at, dataset, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM cube_responses
  WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1
), parsed AS (
  SELECT *, from_json(json_extract(body, '$.data'), '[{"key":["VARCHAR"],"values":["VARCHAR"]}]') AS data FROM chosen
), raw_cells AS (
  SELECT dataset, fetched_at, response_id, unnest(data) AS cell, generate_subscripts(data, 1) AS place FROM parsed
), named AS (
  SELECT c.cell.key[list_position(s.key_names, 'region')] AS region,
         CAST(c.cell.key[list_position(s.key_names, 'kon')] AS BIGINT) AS kon,
         CAST(c.cell.key[list_position(s.key_names, 'ar')] AS BIGINT) AS ar,
         CASE WHEN dataset <> 'civilstand' THEN s.measures[1]
              ELSE map {'G': 'gifta', 'OG': 'ogifta', 'SK': 'skilda'}[c.cell.key[list_position(s.key_names, 'civilstand')]] END AS measure,
         CAST(trim(c.cell.values[1]) AS BIGINT) AS value, fetched_at, response_id, place
  FROM raw_cells c JOIN dataset_specs s USING (dataset)
), figures AS (
  SELECT measure, region, kon, ar, value FROM named WHERE measure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY measure, region, kon, ar ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
), pairs AS (
  SELECT f.*, g.value AS near, median(g.value) OVER (PARTITION BY f.measure, f.region, f.kon, f.ar) AS expected
  FROM figures f JOIN figures g ON g.measure = f.measure AND g.region = f.region AND g.kon = f.kon AND g.ar BETWEEN f.ar - 3 AND f.ar + 3
), judged AS (
  SELECT measure, region, kon, ar, any_value(value) AS value, any_value(expected) AS expected, median(abs(near - expected)) AS spread
  FROM pairs GROUP BY measure, region, kon, ar
)
SELECT * FROM judged WHERE abs(value - expected) > 3 * greatest(1.4826 * spread, sqrt(greatest(expected, 0)))
