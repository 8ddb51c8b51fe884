SELECT DISTINCT response_id, request_id, dataset, status, status = 200 AS ok
FROM cube_responses
