"""Literals for small models and lookup tables."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal via JSON, avoiding the per-element JVM calls of ``lit``."""
    return from_json(lit(json.dumps(value)), data_type)
