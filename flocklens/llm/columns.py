"""Keep a caller's columns apart from those that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.operators.common import materialize

ROW_KEY = "row_key"


def filtered(docs: DataFrame, added: list[str],
             rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a rule that adds columns and drops rows; return the caller's columns alone.

    Columns of ``docs`` that share a name with an added one come back unchanged.
    """
    aside = {c: f"caller's {c}" for c in docs.columns if c in added}
    kept = rule(docs.withColumnsRenamed(aside))
    return kept.select(*(F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """A written copy of ``docs`` in which every row has a number of its own.

    The numbers depend on how the rows are dealt to tasks, so only a written
    copy gives all its readers the same ones.
    """
    return materialize(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))
