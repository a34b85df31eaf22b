"""Data models, from the raw tables to the daily mart. ``graph.Models`` wires them together."""
