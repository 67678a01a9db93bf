"""Structured Streaming jobs: ledger quality per arrival day, first-arrival
de-duplication, late-arrival cutoffs and incremental upload parsing."""
