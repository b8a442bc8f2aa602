WITH t AS (SELECT DISTINCT * FROM inventory_transactions),
n AS (
  SELECT *, lead(transaction_datetime) OVER (
           PARTITION BY inventory_lot_id ORDER BY transaction_datetime, transaction_id) AS end_at
  FROM t WHERE transaction_type IN ('add', 'move', 'deplete', 'delete')
),
s AS (
  SELECT to_location_id AS location_id, CAST(transaction_datetime AS DATE) AS sd, CAST(end_at AS DATE) AS ed
  FROM n WHERE transaction_type IN ('add', 'move') AND to_location_id IS NOT NULL
),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM range(
    (SELECT CAST(MIN(transaction_datetime) AS DATE) FROM t),
    (SELECT CAST(MAX(transaction_datetime) AS DATE) FROM t) + INTERVAL 1 DAY,
    INTERVAL 1 DAY) r(d)
)
SELECT days.day, s.location_id, CAST(COUNT(*) AS BIGINT) AS bins
FROM days JOIN s ON s.sd <= days.day AND (s.ed IS NULL OR s.ed > days.day)
GROUP BY days.day, s.location_id
