WITH x AS (
  SELECT inventory_lot_id, transaction_type, transaction_datetime,
         row_number() OVER (PARTITION BY inventory_lot_id ORDER BY transaction_datetime, transaction_type = 'delete') AS rn
  FROM inventory_transactions WHERE transaction_type IN ('deplete', 'delete')
),
w AS (
  SELECT l.category_id, l.date_added, x.transaction_type = 'deplete' AS depleted,
         COALESCE(x.transaction_datetime, (SELECT MAX(transaction_datetime) FROM inventory_transactions)) AS until
  FROM inventory_lots l LEFT JOIN x ON x.inventory_lot_id = l.inventory_lot_id AND x.rn = 1
),
a AS (SELECT category_id, depleted, (epoch_us(until) - epoch_us(date_added)) // 86400000000 AS age_days FROM w WHERE until >= date_added),
d AS (SELECT category_id, age_days, COUNT(*) AS depleted FROM a WHERE depleted GROUP BY ALL),
r AS (SELECT d.*, (SELECT COUNT(*) FROM a WHERE a.category_id = d.category_id AND a.age_days >= d.age_days) AS at_risk FROM d)
SELECT r.category_id, r.age_days, c.category_name, r.depleted, r.at_risk,
       product(1 - r.depleted / r.at_risk) OVER (PARTITION BY r.category_id ORDER BY r.age_days) AS share_left
FROM r LEFT JOIN categories c ON c.category_id = r.category_id
