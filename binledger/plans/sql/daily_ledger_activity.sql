SELECT CAST(transaction_datetime AS DATE) AS activity_date, transaction_type,
       CAST(COUNT(*) AS BIGINT) AS transactions, CAST(COUNT(DISTINCT inventory_lot_id) AS BIGINT) AS lots
FROM (SELECT DISTINCT * FROM inventory_transactions)
GROUP BY ALL
