"""Cleaning plans: ordered steps applied to a table, proposed from its
profile, replayed from an action log, and guarded against bad transforms."""
