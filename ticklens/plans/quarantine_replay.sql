-- Rejected tick messages that are a valid tick once a missing symbol is taken from the key, a text price read as a number or a time without zone as UTC.
WITH msgs AS (
    SELECT DISTINCT msg_offset, msg_key, CASE WHEN json_valid(msg_value) THEN msg_value END AS j FROM tick_messages
),
fields AS (
    SELECT msg_offset, msg_key, json_type(j, '$.symbol') AS symbol_type, json_extract_string(j, '$.symbol') AS symbol_text,
           json_type(j, '$.price') AS price_type, trim(json_extract_string(j, '$.price')) AS price_text,
           coalesce(json_extract_string(j, '$.event_time'), json_extract_string(j, '$.timestamp')) AS time_text
    FROM msgs WHERE json_type(j) = 'OBJECT'
),
read AS (
    SELECT msg_offset,
           coalesce(symbol_type, 'NULL') = 'NULL' AS by_key,
           CASE WHEN symbol_type = 'VARCHAR' THEN symbol_text
                WHEN coalesce(symbol_type, 'NULL') = 'NULL' THEN nullif(msg_key, '') END AS symbol,
           price_type = 'VARCHAR' AS by_text,
           CASE WHEN price_type <> 'VARCHAR' OR regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN try_cast(price_text AS DOUBLE) END AS price,
           try_strptime(regexp_replace(time_text, 'Z$', '+00:00'), ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS zoned,
           try_strptime(time_text || '+00:00', ['%Y-%m-%dT%H:%M:%S.%g%z', '%Y-%m-%dT%H:%M:%S%z']) AS zoneless
    FROM fields
)
SELECT msg_offset, symbol, price, coalesce(zoned, zoneless) AS event_time,
       list_filter([CASE WHEN by_key THEN 'symbol' END, CASE WHEN by_text THEN 'price' END, CASE WHEN zoned IS NULL THEN 'time' END],
                   lambda x: x IS NOT NULL) AS repairs
FROM read
WHERE symbol IS NOT NULL AND price > 0 AND NOT isinf(price) AND NOT isnan(price) AND coalesce(zoned, zoneless) IS NOT NULL
  AND (by_key OR by_text OR zoned IS NULL)
