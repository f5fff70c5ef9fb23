-- Exact-time scores as first published: unchecked prices and -1 kept as a divisor.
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
)
SELECT t.msg_offset, e.msg_offset AS record_offset, e.pos, t.symbol, t.event_time AS timestamp, e."window",
       CASE WHEN e.std_raw IS NULL OR e.std_raw = 0 OR t.price IS NULL OR e.avg_raw IS NULL THEN NULL
            ELSE (t.price - e.avg_raw) / e.std_raw END AS zscore_price
FROM (SELECT msg_offset, symbol, price, event_time FROM classified
      WHERE symbol IS NOT NULL AND event_time IS NOT NULL) t
JOIN entries e ON t.symbol = e.symbol AND t.event_time = e.timestamp
