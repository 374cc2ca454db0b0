"""Running sums and 1-based row numbers in a global order, without funnelling a
large table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import cut_lineage


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, Column], within: Sequence[str] = ()) -> DataFrame:
    """Add ``sums`` (name: long column) summed over the rows up to each row in ``order``,
    separately for each value of the ``within`` columns, which must not be null.

    ``order`` must be total in each group.  Rows are range-partitioned and stored with
    their partition number, so that the sums inside each partition and the sums of all
    earlier partitions come from the same split.
    """
    parted = cut_lineage(
        df.withColumns({f"_{n}": c.cast("long") for n, c in sums.items()})
        .repartitionByRange(*[F.col(c) for c in within], *order)
        .withColumn("_part", F.spark_partition_id())
    )
    here = Window.partitionBy("_part", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parted.groupBy("_part", *within).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in sums])
    offsets = offsets.select("_part", *within, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_before_{n}") for n in sums])
    local = parted.withColumns({f"_{n}": F.sum(f"_{n}").over(here) for n in sums})
    return local.join(offsets, ["_part", *within]).select(
        *df.columns, *[(F.col(f"_{n}") + F.col(f"_before_{n}")).alias(n) for n in sums]
    )


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, which must be a total
    order, i.e. end with a key."""
    return running_sums(df, order, {name: F.lit(1)}).withColumn(name, F.col(name).cast("int"))
