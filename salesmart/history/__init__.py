"""Change tracking for sales across daily snapshots."""
