"""Whole jobs that end in writes: collection, derivation, alignment, backfill, export, the daily run."""
