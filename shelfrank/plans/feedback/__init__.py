"""Jobs that measure the outcomes of published recommendations."""
