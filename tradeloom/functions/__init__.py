"""Column expressions and the small per-record helpers that run inside Arrow-batched tasks."""
