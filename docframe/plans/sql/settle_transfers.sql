-- Batch settlement: validation, approval, then per-sender running totals within the opening balance.
WITH r AS (SELECT _id, min(from_id) AS from_id, min(to_id) AS to_id, min(amount) AS amount,
                  min(created_at) AS created_at,
                  min(CASE WHEN decision IN ('Y', 'N') AND decided_at >= created_at
                                AND decided_at < created_at + INTERVAL 120 SECOND
                           THEN struct_pack(at := decided_at, yes := decision = 'Y') END) AS w
           FROM transfer_approvals GROUP BY _id),
a AS (SELECT _id, balance FROM accounts WHERE balance IS NOT NULL),
v AS (SELECT r.*, f.balance AS from_balance,
             CASE WHEN r.amount IS NULL OR r.amount <= 0 THEN 'INVALID_AMOUNT'
                  WHEN f._id IS NULL OR t._id IS NULL THEN 'NOT_FOUND'
                  WHEN f.balance < r.amount THEN 'INSUFFICIENT_FUNDS'
                  WHEN w IS NULL THEN 'TIMED_OUT'
                  WHEN NOT w.yes THEN 'DENIED'
                  ELSE 'APPROVED' END AS s
      FROM r LEFT JOIN a f ON f._id = r.from_id LEFT JOIN a t ON t._id = r.to_id),
run AS (SELECT _id, sum(amount) OVER (PARTITION BY from_id ORDER BY created_at, _id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
        FROM v WHERE s = 'APPROVED')
SELECT v._id AS request_id, v.from_id, v.to_id, v.amount,
       CASE WHEN v.s <> 'APPROVED' THEN v.s
            WHEN run.total <= v.from_balance THEN 'COMMITTED'
            ELSE 'INSUFFICIENT_FUNDS' END AS status
FROM v LEFT JOIN run ON run._id = v._id
