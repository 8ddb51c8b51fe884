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
)
SELECT DISTINCT message_id, shard, snapshot_id, shape AS reason
FROM shaped
WHERE shape <> 'ok'
