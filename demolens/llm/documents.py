"""How operators on texts carry the other columns of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_document(docs: DataFrame) -> DataFrame:
    """The text (empty for null) beside a struct ``document`` of all other columns.

    Results may then have columns of any name without a clash.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(
        F.struct(*(others or [F.lit(None).cast("long").alias("doc_id")])).alias("document"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def document_schema(docs: DataFrame, columns: str) -> StructType:
    """The schema of a result with ``document`` and then the given columns."""
    return StructType([docs.schema["document"], *StructType.fromDDL(columns)])
