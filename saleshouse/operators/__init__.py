"""Reusable DataFrame operators: newest row per key, version chains, dense surrogate keys and
running windows."""
