"""Column expressions: rating scale, ratios, dates, text, sentiment labels and reply parsers."""
