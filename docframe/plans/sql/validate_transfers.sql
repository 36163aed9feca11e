-- Amount and account checks of each request against the accounts snapshot.
WITH r AS (SELECT _id, min(from_id) AS from_id, min(to_id) AS to_id, min(amount) AS amount
           FROM transfer_approvals GROUP BY _id),
a AS (SELECT _id, balance FROM accounts WHERE balance IS NOT NULL)
SELECT r._id AS request_id, r.from_id, r.to_id, r.amount,
       CASE WHEN r.amount IS NULL OR r.amount <= 0 THEN 'INVALID_AMOUNT'
            WHEN f._id IS NULL OR t._id IS NULL THEN 'NOT_FOUND'
            WHEN f.balance < r.amount THEN 'INSUFFICIENT_FUNDS'
            ELSE 'OK' END AS status
FROM r LEFT JOIN a f ON f._id = r.from_id LEFT JOIN a t ON t._id = r.to_id
