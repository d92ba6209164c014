"""DataFrame → DataFrame operators over messages, orders and the report."""
