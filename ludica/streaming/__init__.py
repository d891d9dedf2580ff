"""Streaming jobs: library rows appended as they arrive, and review lines cleaned, deduplicated, labelled
and counted continuously, each resuming from its checkpoint without losing or doubling rows."""
