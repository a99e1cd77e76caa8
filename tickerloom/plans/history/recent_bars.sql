SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY ts DESC))::INT AS recency
FROM bar_history QUALIFY recency <= 30
