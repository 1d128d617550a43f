"""Incremental maintenance of Silver and Gold tables from daily updates, without a full rebuild.

All merges are idempotent: reapplying the same updates has no effect.
"""
