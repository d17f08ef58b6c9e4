"""Row-set operators composed from DataFrame primitives: deduplication, pivots,
profiles, quality rules, change application, merges, history and file layout."""
