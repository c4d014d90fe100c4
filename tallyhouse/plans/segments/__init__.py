"""ABC classification of items and customers, and distribution statistics for order amounts."""
