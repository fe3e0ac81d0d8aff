"""Replay-safe writers for KPI outputs."""
