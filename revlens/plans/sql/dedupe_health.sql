-- First received snapshot per id.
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
  SELECT * FROM walk),
items AS (
  SELECT c.extract_id, c.chain_position, CAST(u.i - 1 AS INTEGER) AS item_index, h.request AS source_request, h.page AS source_page,
         h.results[u.i].snapshot_id AS snapshot_id, h.results[u.i].account_id AS account_id,
         h.results[u.i].snapshot_month AS snapshot_month, h.results[u.i].health_score AS health_score,
         h.results[u.i].csm_user_id AS csm_user_id, h.results[u.i].renewal_risk AS renewal_risk,
         h.results[u.i].open_tickets AS open_tickets
  FROM chain c JOIN heads h ON h.extract_id = c.extract_id AND h.request = c.request
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(h.results) + 1)) AS i) u
  WHERE h.status = 200 AND h.error IS NULL),
health AS (
  SELECT trim(snapshot_id, ' ' || chr(9) || chr(13) || chr(10)) AS snapshot_id, trim(account_id, ' ' || chr(9) || chr(13) || chr(10)) AS account_id, snapshot_month, health_score,
         trim(csm_user_id, ' ' || chr(9) || chr(13) || chr(10)) AS csm_user_id, trim(renewal_risk, ' ' || chr(9) || chr(13) || chr(10)) AS renewal_risk, open_tickets, source_page, source_request
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY extract_id, chain_position, item_index) AS rn FROM items)
  WHERE rn = 1)
SELECT * FROM health
