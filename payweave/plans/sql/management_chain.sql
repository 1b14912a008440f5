-- Reporting line of each current primary active assignment on 2025-03-14, walking manager links until the top
-- or the first repeat.
WITH RECURSIVE cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY assignment_id ORDER BY effective_start_date DESC, effective_sequence DESC) AS rn
    FROM (SELECT DISTINCT * FROM assignments
          WHERE DATE '2025-03-14' BETWEEN effective_start_date AND effective_end_date AND effective_latest_change = 'Y')
  ) WHERE rn = 1 AND primary_flag = 'Y' AND assignment_status_type = 'ACTIVE'
), e AS (
  SELECT c.assignment_id AS node, m.assignment_id AS mgr
  FROM cur c LEFT JOIN cur m ON m.assignment_id = c.manager_assignment_id
), walk(node, head, chain, state) AS (
  SELECT node, mgr, CAST([] AS BIGINT[]),
         CASE WHEN mgr IS NULL THEN 'top' WHEN mgr = node THEN 'cycle' ELSE 'open' END
  FROM e
  UNION ALL
  SELECT w.node, e.mgr, list_append(w.chain, w.head),
         CASE WHEN e.mgr IS NULL THEN 'top'
              WHEN e.mgr = w.node OR list_contains(list_append(w.chain, w.head), e.mgr) THEN 'cycle'
              ELSE 'open' END
  FROM walk w JOIN e ON e.node = w.head WHERE w.state = 'open'
)
SELECT node AS assignment_id,
       CAST(CASE WHEN state = 'top' THEN len(chain) END AS INTEGER) AS depth,
       CASE WHEN state = 'top' THEN CASE WHEN len(chain) = 0 THEN node ELSE chain[len(chain)] END END AS top_assignment_id,
       chain, state = 'cycle' AS in_cycle
FROM walk WHERE state <> 'open'
