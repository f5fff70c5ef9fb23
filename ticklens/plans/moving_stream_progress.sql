-- Per 10 s of the log and horizon: ticks that came after some or all of the windows they belong to had closed, with 10 s lateness.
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
logged AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, log_time) AS batch FROM valid
),
fronts AS (
    SELECT b.batch, max(v.event_time) AS front
    FROM (SELECT DISTINCT batch FROM logged) b LEFT JOIN valid v ON v.log_time < b.batch - INTERVAL 10 SECOND
    GROUP BY b.batch
),
windows AS (
    SELECT l.batch, l.msg_offset, f.front - INTERVAL 10 SECOND AS watermark, h.label,
           coalesce(to_timestamp(e * 10) <= f.front - INTERVAL 10 SECOND, false) AS closed
    FROM logged l JOIN fronts f USING (batch)
    CROSS JOIN (VALUES ('30s', 30), ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1h', 3600)) h(label, secs)
    CROSS JOIN LATERAL (SELECT unnest(range(CAST(floor(epoch_us(l.event_time) / 10000000) AS BIGINT) + 1,
                                            CAST(floor(epoch_us(l.event_time) / 10000000) AS BIGINT) + 1 + h.secs // 10)) AS e)
),
per_tick AS (
    SELECT batch, label, watermark, msg_offset, count(*) FILTER (WHERE closed) AS missed, count(*) AS n
    FROM windows GROUP BY ALL
)
SELECT batch AS batch_start, label AS "window", watermark, count(*) AS ticks, count(*) FILTER (WHERE missed > 0) AS late_ticks,
       count(*) FILTER (WHERE missed = n) AS lost_ticks, CAST(sum(missed) AS BIGINT) AS left_out
FROM per_tick GROUP BY batch, label, watermark
