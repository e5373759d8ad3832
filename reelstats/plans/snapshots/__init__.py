"""Cleaning, validation, repair and archiving of wide snapshots."""
