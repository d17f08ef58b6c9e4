"""Column-level building blocks: naming rules, JSON repair and parsing, array and map helpers."""
