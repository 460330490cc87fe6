"""Structured Streaming jobs: runs deduplicated into an append-only table, per-model state,
and pattern search over newly captured scripts. Each resumes from its checkpoint."""
