SELECT * FROM bar_history
WHERE close_price > 0 AND close_price >= low_price AND close_price <= high_price
