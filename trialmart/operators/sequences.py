"""Operations along ordered sequences (such as the pages of one token chain) that stay
distributed however long one sequence is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialmart.session import cut_lineage


def prefix_sums(df: DataFrame, keys: Sequence[str], position: str, value: str, out: str = "prefix") -> DataFrame:
    """Inclusive running sum of ``value`` along consecutive integer ``position``s (0, 1,
    2, ...) within each ``keys`` group.

    Parallel prefix by doubling: after round k each row holds the sum of the 2^k rows
    ending at it, so a sequence of length L needs ceil(log2 L) rounds of equi-joins on
    (keys, position), and no sequence is ever sorted in a single task.
    """
    keys = list(keys)
    current = df.select(*keys, position, F.col(value).alias(out))
    longest = df.agg(F.max(position)).first()[0]
    span = 1
    while longest is not None and span <= longest:
        shifted = current.select(*keys, (F.col(position) + span).alias(position), F.col(out).alias("_add"))
        current = (current.join(shifted, [*keys, position], "left")
                   .select(*keys, position, (F.col(out) + F.coalesce("_add", F.lit(0))).alias(out)))
        current = cut_lineage(current)
        span *= 2
    return df.join(current, [*keys, position])
