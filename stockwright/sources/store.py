"""Typed scans of a store directory.

A store directory holds one Parquet dataset per table, named
``<table>.parquet``.  Every scan applies the declared schema rather than
inferring one, so a file with a drifting physical type fails loudly instead
of silently changing results, and Catalyst can push filters and column
pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the store at ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown store table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Store:
    """Lazy accessor for the tables of one store directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
