"""DataFrame helpers shared by several operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from storepulse.session import get_fanout_partition_count
from storepulse.storage.scratch import ScratchTable, save


def join_side(table: ScratchTable) -> DataFrame:
    """Return a scratch table for the right side of a join, with a broadcast hint if its measured size is small.

    Otherwise both sides are shuffled directly from their files, which lets adaptive query execution split skewed keys.
    """
    return broadcast(table.rows) if table.is_small else table.rows


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``. Rows with a null id cannot be matched and are dropped too."""
    rejected_ids = join_side(save(rejected.select("doc_id"), "rejected"))
    return docs.filter(col("doc_id").isNotNull()).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "anti"
    )


def prefix_sums(
    df: DataFrame, order_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in ``values``, with rows ordered by ``order_by``.

    Sums are computed within range partitions of similar size, and only one subtotal per range is shuffled to a single
    partition. ``df`` is evaluated twice, so it should be cheap to compute.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = df.repartitionByRange(
        get_fanout_partition_count(df.sparkSession), *order_by
    )
    partitioned = save(
        partitioned.withColumns({**values, "_range": spark_partition_id()}), "ranges"
    ).rows
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    global_window = Window.orderBy("_range")
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    offsets = subtotals.select(
        "_range",
        *(sum_preceding(name, global_window).alias(f"_{name}") for name in values),
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        *(
            (sum_preceding(name, local_window) + col(f"_{name}")).alias(name)
            for name in values
        ),
    )
