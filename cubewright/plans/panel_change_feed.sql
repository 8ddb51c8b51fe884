WITH usable AS (
  SELECT DISTINCT message_id, shard, snapshot_id, enqueued_at, value
  FROM panel_messages
  WHERE coalesce(json_valid(value), false) AND json_type(value) = 'ARRAY' AND json_array_length(value) > 0
    AND list_bool_and(list_transform(json_extract(value, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY shard ORDER BY enqueued_at, snapshot_id, message_id) AS turn
  FROM usable
), raw AS (
  SELECT shard, turn, unnest(json_extract(value, '$[*]')) AS r, generate_subscripts(json_extract(value, '$[*]'), 1) AS place
  FROM ordered
), named AS (
  SELECT shard, turn, place,
         TRY_CAST(json_extract_string(r, '$.kon') AS BIGINT) AS kon, TRY_CAST(json_extract_string(r, '$.ar') AS BIGINT) AS ar,
         TRY_CAST(json_extract_string(r, '$.gifta') AS BIGINT) AS gifta, TRY_CAST(json_extract_string(r, '$.ogifta') AS BIGINT) AS ogifta,
         TRY_CAST(json_extract_string(r, '$.skilda') AS BIGINT) AS skilda,
         TRY_CAST(json_extract_string(r, '$.levande_fodda') AS BIGINT) AS levande_fodda,
         TRY_CAST(json_extract_string(r, '$.doda') AS BIGINT) AS doda, TRY_CAST(json_extract_string(r, '$.folkmangd') AS BIGINT) AS folkmangd
  FROM raw
), records AS (
  SELECT * EXCLUDE (place) FROM named
  WHERE kon IS NOT NULL AND ar IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY shard, turn, kon, ar ORDER BY place DESC) = 1
), previous AS (
  SELECT * REPLACE (turn + 1 AS turn) FROM records
), compared AS (
  SELECT coalesce(n.shard, p.shard) AS shard, coalesce(n.turn, p.turn) AS turn,
         coalesce(n.kon, p.kon) AS kon, coalesce(n.ar, p.ar) AS ar,
         CASE
           WHEN p.turn IS NULL THEN 'insert'
           WHEN n.turn IS NULL THEN 'delete'
           WHEN (n.gifta, n.ogifta, n.skilda, n.levande_fodda, n.doda, n.folkmangd)
             IS DISTINCT FROM (p.gifta, p.ogifta, p.skilda, p.levande_fodda, p.doda, p.folkmangd) THEN 'update'
         END AS change,
         n.gifta, n.ogifta, n.skilda, n.levande_fodda, n.doda, n.folkmangd
  FROM records n FULL JOIN previous p ON n.shard = p.shard AND n.turn = p.turn AND n.kon = p.kon AND n.ar = p.ar
)
SELECT o.shard, o.snapshot_id, o.message_id, c.kon, c.ar, c.change,
       c.gifta, c.ogifta, c.skilda, c.levande_fodda, c.doda, c.folkmangd
FROM compared c JOIN ordered o ON c.shard = o.shard AND c.turn = o.turn
WHERE c.change IS NOT NULL
