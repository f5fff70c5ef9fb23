-- Runs of 10 s boundaries without a moving record between two records of a symbol.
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
    SELECT DISTINCT v.symbol, e AS idx
    FROM valid v
    CROSS JOIN LATERAL (SELECT unnest(range(CAST(floor(epoch_us(v.event_time) / 10000000) AS BIGINT) + 1,
                                            CAST(floor(epoch_us(v.event_time) / 10000000) AS BIGINT) + 4)) AS e)
),
nexts AS (
    SELECT symbol, idx, lead(idx) OVER (PARTITION BY symbol ORDER BY idx) AS next_idx FROM ends
)
SELECT symbol, to_timestamp((idx + 1) * 10) AS gap_start, to_timestamp((next_idx - 1) * 10) AS gap_end,
       next_idx - idx - 1 AS missing
FROM nexts WHERE next_idx - idx > 1
