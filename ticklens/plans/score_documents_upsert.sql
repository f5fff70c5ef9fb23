-- Stored documents merged with loaded ones per identity, newest load winning.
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
loaded AS (
    SELECT collection, symbol, timestamp, "window", zscore_price,
           row_number() OVER (PARTITION BY collection, symbol, timestamp, "window"
                              ORDER BY log_time DESC, msg_offset DESC, pos DESC) AS rk
    FROM docs WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
),
stored AS (
    SELECT collection, symbol, timestamp, "window", zscore_price,
           row_number() OVER (PARTITION BY collection, symbol, timestamp, "window" ORDER BY doc_id) AS rk
    FROM score_documents WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
)
SELECT coalesce(l.collection, s.collection) AS collection, coalesce(l.symbol, s.symbol) AS symbol,
       coalesce(l.timestamp, s.timestamp) AS timestamp, coalesce(l."window", s."window") AS "window",
       CASE WHEN l.collection IS NOT NULL THEN l.zscore_price ELSE s.zscore_price END AS zscore_price,
       CASE WHEN l.collection IS NOT NULL THEN 'loaded' ELSE 'stored' END AS source
FROM (SELECT * FROM loaded WHERE rk = 1) l
FULL OUTER JOIN (SELECT * FROM stored WHERE rk = 1) s
  ON l.collection = s.collection AND l.symbol = s.symbol AND l.timestamp = s.timestamp AND l."window" = s."window"
