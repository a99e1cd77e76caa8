"""Report metrics, text and HTML rendering, and email delivery."""
