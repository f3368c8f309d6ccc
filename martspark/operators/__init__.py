"""Domain-agnostic DataFrame operators: deduplication, joins, quality rules, SCD2 and merges."""
