"""Idempotent writers: reruns and restarts neither lose nor duplicate rows."""
