WITH ok AS (
  SELECT DISTINCT response_id, request_id, dataset,
         CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS body
  FROM cube_responses
  WHERE status = 200 AND body IS NOT NULL
)
SELECT response_id, request_id, dataset, CAST(position AS INTEGER) AS position,
       cell.key AS key, cell.values AS "values"
FROM (
  SELECT response_id, request_id, dataset,
         unnest(generate_series(0, len(cells) - 1)) AS position,
         unnest(cells) AS cell
  FROM (
    SELECT *, from_json(json_extract(body, '$.data'), '[{"key":["VARCHAR"],"values":["VARCHAR"]}]') AS cells
    FROM ok
  )
)
