"""Run planning and execution: scopes, write strategies, dependency order and refreshes."""
