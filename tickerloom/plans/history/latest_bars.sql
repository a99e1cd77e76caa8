SELECT * FROM bar_history QUALIFY ts = max(ts) OVER (PARTITION BY ticker)
