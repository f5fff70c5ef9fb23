-- Recomputed aligned statistics against the moving log, per symbol, time and horizon.
WITH decoded AS (
    WITH msgs AS (
        SELECT DISTINCT msg_offset, log_time, msg_value FROM tick_messages
    ),
    parsed AS (
        SELECT msg_offset, log_time, msg_value,
               CASE WHEN json_valid(msg_value) THEN msg_value END AS j,
           coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT', false) AS is_json
        FROM msgs
    ),
    fields AS (
        SELECT msg_offset, log_time, msg_value, j, is_json,
               CASE WHEN is_json AND json_type(j, '$.symbol') = 'VARCHAR'
                    THEN json_extract_string(j, '$.symbol') END AS symbol,
               CASE WHEN is_json AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN try_cast(json_extract(j, '$.price') AS DOUBLE) END AS price,
               CASE WHEN is_json THEN coalesce(json_extract_string(j, '$.event_time'),
                                               json_extract_string(j, '$.timestamp')) END AS time_text
        FROM parsed
    )
    SELECT msg_offset, log_time, msg_value, is_json, symbol, price,
           try_strptime(regexp_replace(time_text, 'Z$', '+00:00'),
                        ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS event_time
    FROM fields
),
classified AS (
    SELECT *, CASE WHEN NOT is_json THEN 'not_json'
                   WHEN symbol IS NULL THEN 'no_symbol'
                   WHEN event_time IS NULL THEN 'bad_time'
                   WHEN price IS NULL OR isnan(price) OR isinf(price) OR price <= 0 THEN 'bad_price' END AS reason
    FROM decoded
),
valid AS (
    SELECT msg_offset, log_time, symbol, price, event_time FROM classified WHERE reason IS NULL
),
ends AS (
    SELECT v.symbol, v.price, h.label, h.secs,
           to_timestamp(e * 10) AS window_end
    FROM valid v
    CROSS JOIN (VALUES ('30s', 30), ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600)) h(label, secs)
    CROSS JOIN LATERAL (SELECT unnest(range(CAST(floor(epoch_us(v.event_time) / 10000000) AS BIGINT) + 1,
                                            CAST(floor(epoch_us(v.event_time) / 10000000) AS BIGINT) + 1 + h.secs // 10)) AS e)
),
stats AS (
    SELECT symbol, window_end, label AS "window", count(*) AS n, avg(price) AS avg_price,
           CASE WHEN min(price) = max(price) AND count(*) > 1 THEN 0.0 ELSE stddev_samp(price) END AS std_price
    FROM ends GROUP BY symbol, window_end, label
),
mov AS (
    SELECT DISTINCT msg_offset, log_time, msg_key, msg_value FROM moving_messages
),
mparsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS j,
           coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT', false) AS is_json FROM mov
),
mrec AS (
    SELECT msg_offset, msg_key,
           CASE WHEN is_json THEN try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') END AS timestamp,
           CASE WHEN is_json AND json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
           CASE WHEN is_json AND json_type(j, '$.windows') = 'ARRAY' THEN json_extract(j, '$.windows') END AS wjson
    FROM mparsed
),
entries AS (
    SELECT m.msg_offset, m.symbol, m.timestamp, CAST(w.pos - 1 AS INTEGER) AS pos,
           json_extract_string(w.e, '$.window') AS "window",
           CASE WHEN json_type(w.e, '$.avg_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(w.e, '$.avg_price') AS DOUBLE) END AS avg_raw,
           CASE WHEN json_type(w.e, '$.std_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(w.e, '$.std_price') AS DOUBLE) END AS std_raw,
           json_extract_string(w.e, '$.warning') AS warning
    FROM mrec m,
         LATERAL (SELECT unnest(CAST(m.wjson AS JSON[])) AS e, generate_subscripts(CAST(m.wjson AS JSON[]), 1) AS pos) w
    WHERE m.wjson IS NOT NULL
),
computed AS (
    SELECT s.* FROM stats s
    WHERE EXISTS (SELECT 1 FROM stats a WHERE a.symbol = s.symbol AND a.window_end = s.window_end AND a."window" = '30s')
),
logged AS (
    SELECT symbol, timestamp AS window_end, "window",
           CASE WHEN avg_raw <> -1.0 THEN avg_raw END AS l_avg, CASE WHEN std_raw <> -1.0 THEN std_raw END AS l_std
    FROM entries WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND "window" IN ('30s', '1m', '5m', '15m', '30m', '1h')
),
keys AS (SELECT symbol, window_end, "window" FROM computed UNION SELECT symbol, window_end, "window" FROM logged)
SELECT k.symbol, k.window_end, k."window",
       (SELECT count(*) FROM logged l WHERE l.symbol = k.symbol AND l.window_end = k.window_end AND l."window" = k."window") AS n_logged,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM logged l WHERE l.symbol = k.symbol AND l.window_end = k.window_end AND l."window" = k."window") THEN 'missing'
         WHEN NOT EXISTS (SELECT 1 FROM computed c WHERE c.symbol = k.symbol AND c.window_end = k.window_end AND c."window" = k."window") THEN 'extra'
         WHEN EXISTS (SELECT 1 FROM logged l JOIN computed c USING (symbol, window_end, "window")
                      WHERE l.symbol = k.symbol AND l.window_end = k.window_end AND l."window" = k."window"
                        AND ((l.l_avg IS NULL AND c.avg_price IS NULL) OR abs(l.l_avg - c.avg_price) <= 1e-9 * greatest(abs(l.l_avg), abs(c.avg_price)))
                        AND ((l.l_std IS NULL AND c.std_price IS NULL) OR abs(l.l_std - c.std_price) <= 1e-9 * greatest(abs(l.l_std), abs(c.std_price)))) THEN 'match'
         ELSE 'differs' END AS status
FROM keys k
