"""Exact row numbers and running aggregates over groups of any size.

A window partitioned by the group alone sorts each group in one task. Here the rows are instead
range-partitioned into similarly sized partitions, so a large group spans many partitions and many small
groups share one. Only one summary row per group and partition passes through a per-group window, which
computes that partition's offset. The partitioned data is materialized because range boundaries come from a
sample and must not change between the two reads or after the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tabscore.functions.names import collection_literal, quoted
from tabscore.operators.joins import prepare_lookup, join_groups
from tabscore.storage import materialize

_PARTITION_ID = "_slice"


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "position",
    total: str | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a 1-based row number per group, sorted by ``order``, and the group size as column ``total`` if given.

    ``store`` materializes the partitioned data and does not need to preserve row order.
    """
    partitioned_df = store(
        _range_partition(rows, groups, order)
        .sortWithinPartitions(*groups, *order)
        .withColumn("_serial", monotonically_increasing_id())
    )
    sizes = partitioned_df.groupBy(*groups, _PARTITION_ID).agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )
    if groups:
        preceding_window, full_window = _partition_windows(groups)
        offset_expr = (
            f"coalesce(sum(_rows) OVER {preceding_window}, 0) - _first + 1 AS _shift"
        )
        offsets = sizes.selectExpr(
            *map(quoted, groups),
            _PARTITION_ID,
            offset_expr,
            f"sum(_rows) OVER {full_window} AS _total",
        )
        with_offsets = join_groups(
            partitioned_df, prepare_lookup(offsets), [*groups, _PARTITION_ID]
        )
    else:
        with_offsets = partitioned_df.withColumns(_literal_offsets(sizes))
    output_exprs = [
        f"_serial + _shift AS {quoted(name)}",
        *([f"_total AS {quoted(total)}"] if total else []),
    ]
    return with_offsets.selectExpr(*map(quoted, rows.columns), *output_exprs)


def with_running_totals(
    rows: DataFrame,
    order: Sequence[str],
    groups: Sequence[str],
    weights: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``cum_w`` and the group total ``total_w`` for every weight ``w``.

    ``keep`` is a filter predicate on ``w``, ``cum_w`` and ``total_w``. It is first applied to per-partition
    aggregates to prune partitions, so selecting a few ranks sorts only a few partitions. It must
    therefore hold for a partition whenever it holds for one of its rows, as :func:`covers_rank` does.
    """
    keep = lit(True) if keep is None else keep
    total_cols = [f"total_{w}" for w in weights]
    partitioned_df = materialize(_range_partition(rows, groups, order))
    preceding_window, full_window = _partition_windows(groups)
    offsets = (
        partitioned_df.groupBy(*groups, _PARTITION_ID)
        .agg(*[expr(f"sum({w}) AS {w}") for w in weights])
        .selectExpr(
            "*",
            *[
                f"coalesce(sum({w}) OVER {preceding_window}, 0) + {w} AS cum_{w}"
                for w in weights
            ],
            *[f"sum({w}) OVER {full_window} AS total_{w}" for w in weights],
        )
        .where(keep)
        .selectExpr(
            *map(quoted, groups),
            _PARTITION_ID,
            *total_cols,
            *[f"cum_{w} - {w} AS _before_{w}" for w in weights],
        )
    )
    running_sums = [
        f"_before_{w} + sum({w}) OVER {_row_window(groups, order)} AS cum_{w}"
        for w in weights
    ]
    joined_df = join_groups(
        partitioned_df, prepare_lookup(offsets), [*groups, _PARTITION_ID]
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), *total_cols, *running_sums
    ).where(keep)


def with_running_max(
    rows: DataFrame, order: Sequence[str], groups: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    partitioned_df = materialize(_range_partition(rows, groups, order))
    preceding_window, _ = _partition_windows(groups)
    offsets = (
        partitioned_df.groupBy(*groups, _PARTITION_ID)
        .agg(F.max(value).alias("_highest"))
        .selectExpr(
            *map(quoted, groups),
            _PARTITION_ID,
            f"max(_highest) OVER {preceding_window} AS _before",
        )
    )
    running_max = f"greatest(_before, max({quoted(value)}) OVER {_row_window(groups, order)}) AS {quoted(name)}"
    return join_groups(
        partitioned_df, prepare_lookup(offsets), [*groups, _PARTITION_ID]
    ).selectExpr(*map(quoted, rows.columns), running_max)


def covers_rank(ranks: Iterable[str]) -> Column:
    """Return whether any of ``ranks``, given as SQL, falls in the row's rank range ``(cum_n - n, cum_n]``."""
    return expr(
        " OR ".join(f"({rank}) > cum_n - n AND ({rank}) <= cum_n" for rank in ranks)
    )


def _range_partition(
    rows: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return rows.repartitionByRange(*groups, *order).withColumn(
        _PARTITION_ID, spark_partition_id()
    )


def _literal_offsets(sizes: DataFrame) -> dict[str, Column]:
    """Inline the offsets as literals. Without groups there is only one row per shuffle partition to collect."""
    offsets, total = {}, 0
    for partition_id, size, first_row_id in sorted(sizes.collect()):
        offsets[partition_id], total = total - first_row_id + 1, total + size
    offset_array = collection_literal(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "array<long>",
    )
    return {
        "_shift": get(offset_array, _PARTITION_ID),
        "_total": lit(total).cast("long"),
    }


def _partition_windows(groups: Sequence[str]) -> tuple[str, str]:
    """Return SQL windows over a group's preceding partitions and all its partitions (at most one row each)."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, groups))}" if groups else ""
    )
    window_prefix = f"{partition_clause} ORDER BY {_PARTITION_ID} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return f"({window_prefix} 1 PRECEDING)", f"({window_prefix} UNBOUNDED FOLLOWING)"


def _row_window(groups: Sequence[str], order: Sequence[str]) -> str:
    partition_keys = ", ".join(map(quoted, [*groups, _PARTITION_ID]))
    sort_keys = ", ".join(map(quoted, order))
    return (
        f"(PARTITION BY {partition_keys} ORDER BY {sort_keys} ROWS UNBOUNDED PRECEDING)"
    )
