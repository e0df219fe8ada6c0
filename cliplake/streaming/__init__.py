"""Checkpointed jobs whose results do not depend on batching, arrival order or restarts."""
