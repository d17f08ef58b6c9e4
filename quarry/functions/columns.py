"""Column naming helpers used by every ingestion job."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

_LOWER_UPPER = re.compile(r"([a-z])([A-Z])")


def snake_case(name: str) -> str:
    """Put ``_`` between a lower-case and an upper-case letter, then lower-case.

    Digits and runs of capitals do not split: ``driverId`` -> ``driver_id``,
    ``fastestLapSpeed`` -> ``fastest_lap_speed``, ``q1`` -> ``q1``.
    """
    return _LOWER_UPPER.sub(r"\1_\2", name).lower()


def to_snake_case(df: DataFrame) -> DataFrame:
    """Rename every top-level column to snake case; two names mapping to one raise."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.toDF(*names)
