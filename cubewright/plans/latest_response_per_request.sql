SELECT request_id, dataset, response_id, fetched_at, ok_fetches FROM (
  SELECT request_id, dataset, response_id, fetched_at,
         count(DISTINCT response_id) OVER (PARTITION BY request_id) AS ok_fetches,
         row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM cube_responses
  WHERE status = 200
)
WHERE rn = 1
