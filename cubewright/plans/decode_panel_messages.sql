SELECT message_id, dequeue_count, snapshot_id, shard,
       json_extract_string(r, '$.region') AS region,
       TRY_CAST(json_extract_string(r, '$.kon') AS BIGINT) AS kon, TRY_CAST(json_extract_string(r, '$.ar') AS BIGINT) AS ar, TRY_CAST(json_extract_string(r, '$.gifta') AS BIGINT) AS gifta, TRY_CAST(json_extract_string(r, '$.ogifta') AS BIGINT) AS ogifta, TRY_CAST(json_extract_string(r, '$.skilda') AS BIGINT) AS skilda,
       TRY_CAST(json_extract_string(r, '$.levande_fodda') AS BIGINT) AS levande_fodda, TRY_CAST(json_extract_string(r, '$.doda') AS BIGINT) AS doda, TRY_CAST(json_extract_string(r, '$.folkmangd') AS BIGINT) AS folkmangd
FROM (
  SELECT message_id, dequeue_count, snapshot_id, shard, unnest(json_extract(value, '$[*]')) AS r
  FROM panel_messages
  WHERE coalesce(json_valid(value), false) AND json_type(value) = 'ARRAY'
    AND list_bool_and(list_transform(json_extract(value, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
)
