"""A join that stays even when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key from which on they are spread over tasks, if they are also more than a 500th of all rows.
HOT_ROWS = 1_000_000


def join_counted(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """Join every row to its key's row of ``facts``, whose column ``_n`` says how many rows the key has.

    ``total`` is about the number of rows. Hot keys are few by their definition, so their facts are broadcast and their
    rows stay where they are; all others are shuffled.
    """
    is_hot = F.col("_n") > max(HOT_ROWS, total // 500)
    hot = F.broadcast(facts.where(is_hot).drop("_n"))
    if hot.isEmpty():
        return rows.join(facts.drop("_n"), key)
    rest = rows.join(hot, key, "left_anti").join(facts.where(~is_hot).drop("_n"), key)
    return rows.join(hot, key).unionByName(rest)
