"""Generic DataFrame operators: quarantine, keep-first, upsert, SCD2, keys, lookups, profiling."""
