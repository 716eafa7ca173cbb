"""Structured Streaming jobs: live 15-minute counts and seasonal alerts."""
