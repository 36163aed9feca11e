-- Earliest valid Y/N decision within 120 seconds (N first at equal times), else a timeout.
WITH d AS (
  SELECT _id, min(CASE WHEN decision IN ('Y', 'N') AND decided_at >= created_at
                            AND decided_at < created_at + INTERVAL 120 SECOND
                       THEN struct_pack(at := decided_at, yes := decision = 'Y') END) AS w
  FROM transfer_approvals GROUP BY _id)
SELECT _id AS request_id,
       CASE WHEN w IS NULL THEN 'TIMED_OUT' WHEN w.yes THEN 'APPROVED' ELSE 'DENIED' END AS outcome,
       w.at AS decided_at
FROM d
