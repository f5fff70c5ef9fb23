-- Tick instants as UTC text and as wall-clock text with offset in Asia/Ho_Chi_Minh.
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
local AS (
    SELECT msg_offset, event_time, event_time AT TIME ZONE 'Asia/Ho_Chi_Minh' AS wall
    FROM valid
),
offs AS (
    SELECT *, CAST(round((epoch_us(wall) - epoch_us(event_time AT TIME ZONE 'UTC')) / 1000000) AS BIGINT) AS off_s
    FROM local
)
SELECT msg_offset,
       strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS utc_text,
       strftime(wall, '%Y-%m-%dT%H:%M:%S.%g')
         || CASE WHEN off_s < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off_s) // 3600 AS VARCHAR), 2, '0') || ':'
         || lpad(CAST((abs(off_s) % 3600) // 60 AS VARCHAR), 2, '0') AS local_text
FROM offs
