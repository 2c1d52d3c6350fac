"""Turns raw documents into packed training sequences, one written stage after the other."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskpanel.llm import jobs

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", jobs.quality_stage),
    ("repeated lines", jobs.line_stage),
    ("near-duplicates", jobs.similarity_stage),
    ("packing", jobs.pack_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies the stages to the table ``documents``; each stage's result is written as Parquet and read by the next."""
    docs = jobs.table(spark, tables, "documents")
    for name, stage in STAGES:
        folder = jobs.run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
