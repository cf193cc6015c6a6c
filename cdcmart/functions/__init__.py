"""Column expressions for JSON payloads, timezone-naive timestamps, aggregations and exact monetary arithmetic."""
