SELECT ticker, ts AS ds, close_price AS y, row_number() OVER (ORDER BY ticker, ts) AS row_no,
       row_number() OVER (PARTITION BY ticker ORDER BY ts) AS bar_no
FROM bar_history
