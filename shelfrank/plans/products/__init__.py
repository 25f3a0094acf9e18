"""Product relationships derived from browsing and purchase behavior."""
