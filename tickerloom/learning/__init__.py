"""Models trained across all tickers or all rated headlines."""
