SELECT ticker, count(*) AS bars, avg(volume) AS avg_volume, arg_max(volume, ts) AS latest_volume,
       latest_volume / nullif(avg_volume, 0) AS volume_ratio
FROM bar_history GROUP BY ticker
