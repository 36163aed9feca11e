-- One row per resume token.
SELECT DISTINCT ON (_id) * FROM order_changes
