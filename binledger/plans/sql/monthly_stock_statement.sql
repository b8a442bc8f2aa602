WITH t AS (
  SELECT DISTINCT * FROM inventory_transactions
  WHERE transaction_type IN ('add', 'move', 'deplete', 'delete')
),
n AS (
  SELECT *, lead(transaction_datetime) OVER w AS end_at, lead(transaction_type) OVER w AS end_type
  FROM t WINDOW w AS (PARTITION BY inventory_lot_id ORDER BY transaction_datetime, transaction_id)
),
s AS (
  SELECT to_location_id AS location_id, transaction_type AS start_type, end_type,
         CAST(date_trunc('month', transaction_datetime) AS DATE) AS start_month, CAST(date_trunc('month', end_at) AS DATE) AS end_month
  FROM n WHERE transaction_type IN ('add', 'move') AND to_location_id IS NOT NULL
),
m AS (
  SELECT location_id, CAST(unnest(generate_series(first_month, (SELECT date_trunc('month', MAX(transaction_datetime)) FROM inventory_transactions), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT location_id, CAST(MIN(start_month) AS TIMESTAMP) AS first_month FROM s GROUP BY location_id)
),
g AS (
  SELECT m.month, m.location_id,
         COUNT(*) FILTER (start_month < month AND (end_month IS NULL OR end_month >= month)) AS opening,
         COUNT(*) FILTER (start_month = month AND start_type = 'add') AS added,
         COUNT(*) FILTER (start_month = month AND start_type = 'move') AS moved_in,
         COUNT(*) FILTER (end_month = month AND end_type IN ('add', 'move')) AS moved_out,
         COUNT(*) FILTER (end_month = month AND end_type = 'deplete') AS depleted,
         COUNT(*) FILTER (end_month = month AND end_type = 'delete') AS deleted
  FROM m JOIN s USING (location_id) GROUP BY ALL
)
SELECT *, opening + added + moved_in - moved_out - depleted - deleted AS closing FROM g
