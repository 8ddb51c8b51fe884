WITH per_request AS (
  SELECT q.region, (SELECT max(r.fetched_at) FROM cube_responses r WHERE r.request_id = q.request_id AND r.status = 200) AS answered
  FROM cube_requests q
), fetched AS (
  SELECT region AS area, CASE WHEN count(*) = count(answered) THEN min(answered) END AS fetched_at FROM per_request GROUP BY region
), published AS (
  SELECT region AS area, max(published_at) AS published_at FROM population_cube GROUP BY region
), usable AS (
  SELECT shard, enqueued_at,
         CASE WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'ARRAY' OR json_array_length(value) = 0 THEN false
              ELSE list_bool_and(list_transform(json_extract(value, '$[*]'), lambda x: json_type(x) = 'OBJECT')) END AS ok
  FROM panel_messages
), enqueued AS (
  SELECT shard AS area, max(enqueued_at) FILTER (WHERE ok) AS enqueued_at FROM usable GROUP BY shard
), loaded AS (
  SELECT region_code AS area, max(loaded_at) AS loaded_at FROM population_data GROUP BY region_code
)
SELECT area, published_at, fetched_at, enqueued_at, loaded_at,
       CASE WHEN fetched_at IS NULL OR fetched_at < published_at THEN 'fetch'
            WHEN enqueued_at IS NULL OR enqueued_at < fetched_at THEN 'publish'
            WHEN loaded_at IS NULL OR loaded_at < enqueued_at THEN 'load' END AS behind
FROM published FULL JOIN fetched USING (area) FULL JOIN enqueued USING (area) FULL JOIN loaded USING (area)
WHERE area IS NOT NULL
