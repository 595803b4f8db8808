"""Null injection for validation tests.

Each chosen column of each row is nulled with probability ``p``.  The draw is a
hash of (seed, column, row key), so it is independent across columns and rows
and gives the same rows however Spark splits the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_SCALE = 1 << 30


def uniform_draw(seed: int, name: str, keys: Sequence[str]) -> Column:
    """A deterministic draw in [0, 1) from the seed, a column name and the row key."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_SCALE)) / F.lit(float(_SCALE))


def inject_nulls(df: DataFrame, columns: Sequence[str], keys: Sequence[str],
                 probability: float = 0.05, seed: int = 0) -> DataFrame:
    """Null each listed column independently with ``probability``.

    ``a.b`` names a nested field: the field is nulled inside its struct and the
    struct itself is left as it was (a null struct stays null).
    """
    out = df
    for name in columns:
        keep = uniform_draw(seed, name, keys) >= F.lit(float(probability))
        if "." in name:
            parent, child = name.split(".", 1)
            struct = F.col(parent)
            changed = struct.withField(child, F.when(keep, struct.getField(child)))
            out = out.withColumn(parent, F.when(struct.isNull(), struct).otherwise(changed))
        else:
            out = out.withColumn(name, F.when(keep, F.col(name)))
    return out
