"""DataFrame operators: decoding, checks, key resolution, windows, lookups, admission and reports."""
