-- Z-score log records with a score array (empty ones included), entries in given order.
WITH zs AS (
    SELECT DISTINCT msg_offset, log_time, msg_value FROM zscore_messages
),
zparsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j,
           coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT', false) AS is_json FROM zs
),
zrec AS (
    SELECT msg_offset, log_time,
           try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS timestamp,
           CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
           json_extract(j, '$.zscores') AS zjson
    FROM zparsed
    WHERE is_json AND json_type(j, '$.zscores') = 'ARRAY'
),
zentries AS (
    SELECT z.msg_offset, z.log_time, CAST(w.pos - 1 AS INTEGER) AS pos, z.timestamp, z.symbol,
           json_extract_string(w.e, '$.window') AS "window",
           CASE WHEN json_type(w.e, '$.zscore_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(w.e, '$.zscore_price') AS DOUBLE) END AS zscore_price
    FROM zrec z,
         LATERAL (SELECT unnest(CAST(z.zjson AS JSON[])) AS e, generate_subscripts(CAST(z.zjson AS JSON[]), 1) AS pos) w
),
docs AS (
    SELECT *, 'price-zscore-' || "window" AS collection
    FROM zentries WHERE "window" IN ('30s', '1m', '5m', '15m', '30m', '1h')
),
grouped AS (
    SELECT msg_offset, list(struct_pack("window" := "window", zscore_price := zscore_price) ORDER BY pos) AS zscores
    FROM zentries GROUP BY msg_offset
)
SELECT z.msg_offset, z.timestamp, z.symbol, coalesce(g.zscores, []) AS zscores
FROM zrec z LEFT JOIN grouped g USING (msg_offset)
