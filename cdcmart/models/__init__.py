"""Models for the sixteen warehouse tables, each defined as a pure function of its input tables."""
