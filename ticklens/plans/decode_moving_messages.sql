-- Moving log records decoded; -1 statistics read back as NULL, entries in given order.
WITH mov AS (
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
),
decoded_entries AS (
    SELECT msg_offset,
           list(struct_pack("window" := "window",
                            avg_price := CASE WHEN avg_raw <> -1.0 THEN avg_raw END,
                            std_price := CASE WHEN std_raw <> -1.0 THEN std_raw END,
                            warning := warning) ORDER BY pos) AS windows
    FROM entries GROUP BY msg_offset
)
SELECT m.msg_offset, m.msg_key, m.timestamp, m.symbol,
       CASE WHEN m.wjson IS NULL THEN NULL ELSE coalesce(d.windows, []) END AS windows
FROM mrec m LEFT JOIN decoded_entries d USING (msg_offset)
