-- Seconds until the first strictly higher price within 20 s.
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
pairs AS (
    SELECT a.msg_offset, a.symbol, a.event_time, a.price,
           min(b.event_time) FILTER (WHERE b.price > a.price) AS hi_t,
           min(b.event_time) FILTER (WHERE b.price < a.price) AS lo_t
    FROM valid a LEFT JOIN valid b
      ON a.symbol = b.symbol AND b.event_time > a.event_time
     AND b.event_time <= a.event_time + INTERVAL 20 SECOND
    GROUP BY a.msg_offset, a.symbol, a.event_time, a.price
),
fp AS (
    SELECT msg_offset, symbol,
           strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS timestamp,
           coalesce((epoch_us(hi_t) - epoch_us(event_time)) / 1e6, 20.0) AS higher_window,
           hi_t IS NOT NULL AS higher_found,
           coalesce((epoch_us(lo_t) - epoch_us(event_time)) / 1e6, 20.0) AS lower_window,
           lo_t IS NOT NULL AS lower_found
    FROM pairs
)
SELECT msg_offset, timestamp, higher_window FROM fp
