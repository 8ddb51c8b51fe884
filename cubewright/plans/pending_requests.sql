WITH fetches AS (
  SELECT DISTINCT request_id, response_id, dataset, status, fetched_at FROM cube_responses
), history AS (
  SELECT request_id,
         count(*) AS attempts,
         count(*) FILTER (WHERE status = 200) AS ok_fetches,
         arg_max(status, (fetched_at, response_id)) AS last_status,
         arg_max(dataset, (fetched_at, response_id)) AS dataset,
         max(fetched_at) AS last_fetched_at
  FROM fetches
  GROUP BY request_id
)
SELECT q.request_id, q.dataset, q.region, CAST(coalesce(h.attempts, 0) AS BIGINT) AS attempts, h.last_status
FROM cube_requests q LEFT JOIN history h USING (request_id)
WHERE coalesce(h.ok_fetches, 0) = 0
