"""Many-to-one left lookups of a statistics table, safe under skew.

A fact table (delivery lines or requests) gets the row of a per-key table
that matches its key; every fact row is kept. Two strategies:

* When the table's row count is at most ``broadcast_rows`` (known exactly from
  the fitted statistics), it is broadcast and facts are not shuffled.
* Otherwise the join shuffles on the key. Hot keys (each holding a large share
  of the fitted rows) and null keys would land in one partition, so those fact
  rows get a salt in [0, salts) from a hash of the row, and the table rows of
  hot keys are repeated once per salt. Every fact row still meets exactly one
  table row, so the result is the plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(facts: DataFrame, table: DataFrame, fact_key: str, table_key: str,
                table_rows: int, hot_values: Sequence = (), broadcast_rows: int = 1_000_000,
                salts: int = 64) -> DataFrame:
    """Left-join ``table`` onto ``facts`` by ``facts[fact_key] == table[table_key]``.

    ``table`` must hold each ``table_key`` at most once; its ``table_key`` column
    is dropped from the result.
    """
    key_type = table.schema[table_key].dataType
    fk = F.col(fact_key).cast(key_type)
    if table_rows <= broadcast_rows:
        joined = facts.join(F.broadcast(table), fk == F.col(table_key), "left")
        return joined.drop(table_key)
    hot = list(hot_values)
    spread = F.col(fact_key).isNull()
    if hot:
        spread = spread | fk.isin(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = facts.withColumn("_salt", F.when(spread, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
    if hot:
        copies = F.when(F.col(table_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
            F.array(F.lit(0)))
    else:
        copies = F.array(F.lit(0))
    salted_table = table.withColumn("_tsalt", F.explode(copies))
    joined = salted_facts.join(
        salted_table, (fk == F.col(table_key)) & (F.col("_salt") == F.col("_tsalt")), "left")
    return joined.drop(table_key, "_salt", "_tsalt")
