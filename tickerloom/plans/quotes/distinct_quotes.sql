SELECT DISTINCT * FROM quote_ticks
