"""Workflows that modify a store. Each publishes once and can be retried after an interruption."""
