"""Data-quality checks: row rules, declared tests, reconciliations and drift."""
