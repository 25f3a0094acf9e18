"""Catalog jobs: snapshots, version history, full dumps and stock availability."""
