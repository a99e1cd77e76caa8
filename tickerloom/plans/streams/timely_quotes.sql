-- uses: arrivals
SELECT * FROM arrivals WHERE NOT is_late
