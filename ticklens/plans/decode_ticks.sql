-- Tick messages decoded: symbol (JSON string), price (JSON number only), event time
-- (event_time, else timestamp; ISO-8601 with required zone), NULL where not supplied.
WITH msgs AS (
    SELECT DISTINCT msg_offset, msg_value FROM tick_messages
),
parsed AS (
    SELECT msg_offset, msg_value,
           CASE WHEN json_valid(msg_value) THEN msg_value END AS j,
           coalesce(json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT', false) AS is_json
    FROM msgs
),
fields AS (
    SELECT msg_offset, msg_value, j, is_json,
           CASE WHEN is_json AND json_type(j, '$.symbol') = 'VARCHAR'
                THEN json_extract_string(j, '$.symbol') END AS symbol,
           CASE WHEN is_json AND json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(json_extract(j, '$.price') AS DOUBLE) END AS price,
           CASE WHEN is_json THEN coalesce(json_extract_string(j, '$.event_time'),
                                           json_extract_string(j, '$.timestamp')) END AS time_text
    FROM parsed
)
SELECT msg_offset, symbol, price,
       try_strptime(regexp_replace(time_text, 'Z$', '+00:00'),
                    ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS event_time
FROM fields
