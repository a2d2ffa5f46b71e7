"""Sensitivity tags, column masks and published views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SENSITIVITY_METADATA_KEY = "sensitivity"

# Allowed sensitivity tags for a column.
SENSITIVITY_TAGS = ("PII", "PRICE", "SENSITIVE", "EMAIL")

# Placeholders that replace masked values.
PII_MASK = "[PII withheld]"
EMAIL_MASK = "[email redacted]"
PHONE_MASK = "[phone redacted]"


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Add tags to column metadata, which is stored with the table. Tags do not mask values."""
    for name, tag in tags.items():
        if tag not in SENSITIVITY_TAGS:
            raise ValueError(
                f"tag {tag!r} of column {name!r} is not one of {SENSITIVITY_TAGS}"
            )
        df = df.withMetadata(name, {SENSITIVITY_METADATA_KEY: tag})
    return df


def get_column_tags(schema: StructType) -> dict[str, str]:
    """Return the sensitivity tag of each tagged column."""
    tags = {
        column.name: column.metadata.get(SENSITIVITY_METADATA_KEY) for column in schema
    }
    return {name: tag for name, tag in tags.items() if tag}


def mask_columns(df: DataFrame, masks: Mapping[str, str]) -> DataFrame:
    """Mask the given columns with literals, nulls included, so the originals are never scanned."""
    unknown_cols = sorted(set(masks) - set(df.columns))
    if unknown_cols:
        raise ValueError(f"no such columns to mask: {unknown_cols}")
    tags = {
        name: tag for name, tag in get_column_tags(df.schema).items() if name in masks
    }
    return tag_columns(df.withColumns({name: lit(masks[name]) for name in masks}), tags)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temporary view and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
