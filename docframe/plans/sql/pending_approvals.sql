-- Requests without any decision, newest first.
WITH p AS (SELECT _id, min(from_id) AS from_id, min(to_id) AS to_id, min(amount) AS amount,
                  min(created_at) AS created_at
           FROM transfer_approvals GROUP BY _id HAVING count(decision) = 0)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, _id) AS INTEGER) AS position,
       _id AS request_id, from_id, to_id, amount, created_at
FROM p
