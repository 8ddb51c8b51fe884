WITH shaped AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(json_valid(value), false) THEN 'invalid'
      WHEN json_type(value) <> 'ARRAY' THEN 'invalid'
      WHEN json_array_length(value) = 0 THEN 'empty'
      WHEN list_bool_and(list_transform(json_extract(value, '$[*]'), lambda x: json_type(x) = 'OBJECT')) THEN 'ok'
      ELSE 'invalid'
    END AS shape
  FROM panel_messages
), current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shard ORDER BY enqueued_at DESC, snapshot_id DESC, message_id DESC) AS rn
    FROM shaped
    WHERE shape = 'ok'
  )
  WHERE rn = 1
), serving AS (
  SELECT shard AS region_code,
         TRY_CAST(json_extract_string(r, '$.ar') AS BIGINT) AS year,
         TRY_CAST(json_extract_string(r, '$.kon') AS BIGINT) AS gender_code,
         TRY_CAST(json_extract_string(r, '$.folkmangd') AS BIGINT) AS total_population,
         snapshot_id
  FROM (SELECT shard, snapshot_id, unnest(json_extract(value, '$[*]')) AS r FROM current)
)
SELECT * FROM serving
