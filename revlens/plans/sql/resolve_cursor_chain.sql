-- Requests on each extract's cursor chain.
WITH heads AS (
  SELECT extract_id, request, status, page, error, results,
         CASE WHEN status <> 200 OR error IS NOT NULL THEN retry_url
              WHEN next_cursor IS NOT NULL THEN next_cursor || '.json' END AS next_request
  FROM cs_health_pages),
chain AS (
  WITH RECURSIVE walk(extract_id, chain_position, request, status, next_request) AS (
    SELECT extract_id, 1, request, status, next_request FROM heads WHERE request = extract_id || '/cursor_001.json'
    UNION ALL
    SELECT w.extract_id, w.chain_position + 1, h.request, h.status, h.next_request
    FROM walk w JOIN heads h ON h.extract_id = w.extract_id AND h.request = w.next_request
    WHERE w.chain_position < 1000)
  SELECT * FROM walk)
SELECT extract_id, CAST(chain_position AS INTEGER) AS chain_position, request, status, next_request FROM chain
