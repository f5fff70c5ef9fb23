-- Six-horizon statistics at boundaries whose 30 s "window" holds a tick.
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
)
SELECT s.symbol, s.window_end, s."window", s.n, s.avg_price, s.std_price
FROM stats s
WHERE EXISTS (SELECT 1 FROM stats a WHERE a.symbol = s.symbol AND a.window_end = s.window_end AND a."window" = '30s')
