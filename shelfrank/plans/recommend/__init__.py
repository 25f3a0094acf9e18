"""Generating, publishing and backtesting recommendation lists."""
