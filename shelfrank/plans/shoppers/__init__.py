"""User-level and audience-level behaviour analytics."""
