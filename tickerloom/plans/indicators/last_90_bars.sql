SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS n
FROM (SELECT * FROM bar_history
      QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ts DESC) <= 90)
