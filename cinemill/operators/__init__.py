"""General DataFrame operators; column names and constants are arguments."""
