"""Transforms from raw messages and responses to typed rows, shared by batch and streaming jobs."""
