"""Helpers for escaping column names and building large literals."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping special characters."""
    return col(quoted(name))


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal from JSON, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(values)), data_type)
