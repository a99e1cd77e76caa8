-- uses: technical_snapshot
WITH exact AS (
    SELECT ticker, sufficient, volume,
           COLUMNS('rsi|macd|band|close|intraday')::VARCHAR::DECIMAL(38, 8)
    FROM technical_snapshot
), shown AS (
    SELECT ticker, sufficient, volume,
           coalesce(round(rsi, 1)::VARCHAR, 'N/A') AS rsi,
           coalesce(round(COLUMNS('macd'), 3)::VARCHAR, 'N/A'),
           coalesce(round(COLUMNS('band|close'), 2)::VARCHAR, 'N/A'),
           printf('%+.2f', round(intraday_pct, 2)::DOUBLE) AS intraday_pct
    FROM exact
)
SELECT ticker,
       CASE WHEN sufficient
            THEN printf('   RSI: %s | MACD: %s/%s | BB: $%s vs U:%s M:%s L:%s',
                        rsi, macd, macd_signal, close_price, upper_band, middle_band, lower_band)
                 || chr(10) || printf('   Price: $%s (%s%%) | Vol: %,d',
                                      close_price, intraday_pct, volume)
            ELSE '   Technical: Insufficient data' END AS line_text
FROM shown
