-- Requests, failures and latency percentiles per requested symbol and minute.
WITH caps AS (
    SELECT DISTINCT capture_id, requested_at, status, body, latency_ms FROM quote_captures
),
cls AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN body END AS j,
           coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_json
    FROM caps
),
vals AS (
    SELECT *,
           CASE WHEN status = 200 AND is_json AND json_type(j, '$.symbol') = 'VARCHAR'
                THEN json_extract_string(j, '$.symbol') END AS symbol,
           CASE WHEN status = 200 AND is_json
                 AND regexp_matches(trim(json_extract_string(j, '$.price')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN try_cast(trim(json_extract_string(j, '$.price')) AS DOUBLE) END AS price_num
    FROM cls
),
outcomes AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'timed_out'
                WHEN status <> 200 THEN 'refused'
                WHEN symbol IS NOT NULL AND symbol <> '' AND price_num IS NOT NULL
                     AND NOT isinf(price_num) AND NOT isnan(price_num) AND price_num > 0 THEN 'accepted'
                ELSE 'malformed' END AS outcome
    FROM vals
),
asked AS (SELECT DISTINCT capture_id, symbol FROM capture_requests)
SELECT a.symbol, date_trunc('minute', requested_at) AS minute, count(*) AS requests,
       avg(CASE WHEN outcome = 'accepted' THEN 0.0 ELSE 1.0 END) AS failed_share,
       CAST(quantile_disc(latency_ms, 0.5) AS INTEGER) AS p50_ms,
       CAST(quantile_disc(latency_ms, 0.95) AS INTEGER) AS p95_ms,
       CAST(quantile_disc(latency_ms, 0.99) AS INTEGER) AS p99_ms
FROM outcomes o JOIN asked a USING (capture_id) GROUP BY 1, 2
