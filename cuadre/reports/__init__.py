"""Sales reports.

Functions that take ``sales`` expect clean rows, such as the stored sales table. Those that take
``raw`` are unaffected by duplicates or deduplicate only where needed, which avoids the cost of
cleaning the entire input.
"""
