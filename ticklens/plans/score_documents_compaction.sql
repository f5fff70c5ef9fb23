-- One row per set of copied stored documents: the earliest and the set size.
SELECT min(doc_id) AS doc_id, collection, timestamp, symbol, "window", zscore_price, count(*) AS copies
FROM score_documents GROUP BY collection, timestamp, symbol, "window", zscore_price
