-- Open, high, low and close price of every period that holds a tick, each length from the ticks themselves.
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
h(label, secs) AS (
    VALUES ('30s', 30), ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600)
),
dealt AS (
    SELECT symbol, label, msg_offset, event_time, price,
           to_timestamp(floor(epoch(event_time) / secs) * secs) AS period_start
    FROM valid, h
)
SELECT symbol, label AS "window", period_start, count(*) AS ticks,
       first(price ORDER BY event_time, msg_offset) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_time, msg_offset) AS close
FROM dealt GROUP BY ALL
