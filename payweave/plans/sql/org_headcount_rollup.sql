-- Direct and all-level reports of each current primary active assignment on 2025-03-14.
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
, done AS (SELECT * FROM walk WHERE state <> 'open'),
direct AS (SELECT mgr, count(*) AS n FROM e WHERE mgr IS NOT NULL GROUP BY mgr),
total AS (
  SELECT anc, count(*) AS n FROM (SELECT node, unnest(chain) AS anc FROM done) WHERE anc <> node GROUP BY anc
)
SELECT e.node AS assignment_id, CAST(coalesce(direct.n, 0) AS BIGINT) AS direct_reports,
       CAST(coalesce(total.n, 0) AS BIGINT) AS total_reports
FROM e LEFT JOIN direct ON direct.mgr = e.node LEFT JOIN total ON total.anc = e.node
