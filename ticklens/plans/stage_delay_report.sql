-- Per minute and stage: items that got there, items lost before it, and their delays.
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
zs AS (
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
mrec AS (
    SELECT log_time, json_extract_string(j, '$.symbol') AS symbol,
           try_strptime(regexp_replace(json_extract_string(j, '$.timestamp'), 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S%z']) AS timestamp
    FROM (SELECT log_time, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM moving_messages)
    WHERE json_type(j, '$.windows') = 'ARRAY'
),
seen AS (
    SELECT 1 AS nr, symbol, epoch_us(event_time) AS due, epoch_us(log_time) AS seen FROM valid
    UNION ALL SELECT 2, symbol, epoch_us(timestamp), epoch_us(log_time) FROM mrec
    UNION ALL SELECT 3, symbol, epoch_us(timestamp), epoch_us(log_time) FROM zrec
    UNION ALL SELECT 4, symbol, epoch_us(timestamp), CAST(concat('0x', doc_id[:8]) AS BIGINT) * 1000000
    FROM score_documents WHERE regexp_matches(doc_id, '^[0-9a-fA-F]{8}')
),
reached AS (
    SELECT nr, symbol, due, (min(seen) - due) / 1e6 AS delay FROM seen
    WHERE symbol IS NOT NULL AND due % 10000000 = 0 GROUP BY nr, symbol, due
),
items AS (SELECT symbol, due, list(nr) AS nrs FROM reached GROUP BY symbol, due),
stages AS (SELECT * FROM (VALUES (1, 'tick'), (2, 'moving'), (3, 'zscore'), (4, 'stored')) s(nr, stage))
SELECT date_trunc('minute', make_timestamp(i.due)) AS minute, s.stage, count(r.delay) AS reached,
       count(*) FILTER (WHERE s.nr > 1 AND r.delay IS NULL AND list_has_all(i.nrs, range(1, s.nr))) AS lost,
       quantile_disc(r.delay, 0.5) AS p50_s, quantile_disc(r.delay, 0.95) AS p95_s, max(r.delay) AS max_s
FROM items i CROSS JOIN stages s LEFT JOIN reached r ON r.symbol = i.symbol AND r.due = i.due AND r.nr = s.nr
GROUP BY 1, 2
