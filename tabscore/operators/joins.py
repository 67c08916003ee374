"""Skew-resistant joins using broadcasting and key salting."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tabscore.functions.names import column, quoted
from tabscore.session import map_concurrently
from tabscore.storage import materialize, materialize_columns

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Maximum build-side size per partition in a shuffle hash join, since the hash table cannot spill.
HASHED_PARTITION_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if its estimated size is within the limit.

    A larger table uses a shuffle join. Because the join reads materialized data rather than the output of
    an aggregation, adaptive query execution can split the other side's skewed partitions.
    """
    lookup_df = materialize(table)
    return broadcast(lookup_df) if _fits_broadcast(lookup_df) else lookup_df


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    size: str,
    salt_cols: Sequence[Column | str],
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Left-join a ``summary`` with one row per ``key``, whose ``size`` column holds that key's row count.

    The summary is materialized with ``store`` and broadcast if small enough. Otherwise hot keys are salted
    by hashing ``salt_cols``, and only their summary rows are replicated. A key is hot if it has more rows than
    an average shuffle partition, so there are fewer hot keys than partitions. Null keys never match but are also salted.
    """
    summary_df = store(summary)
    if _fits_broadcast(summary_df):
        return rows.join(broadcast(summary_df), key, "left")
    # Without a hint, Spark may auto-broadcast an oversized summary based on its compressed file size.
    lookup = (
        summary_df.hint(_shuffle_join_hint(summary_df))
        if summary_df.inputFiles()
        else summary_df
    )
    return _join_salted(
        rows, lookup, key, summary_df.select(column(key), column(size)), salt_cols
    )


def join_lookups(rows: DataFrame, lookups: Sequence[DataFrame]) -> DataFrame:
    """Left-join each lookup on its first column, which must be unique in the lookup and exist in ``rows``.

    Each lookup is sized separately and broadcast if small enough. Otherwise rows are counted per key
    and hot keys are salted with a hash of the row content, as in :func:`join_summary`.
    """

    def prepare_join(lookup: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        df = materialize(lookup)
        return df, (
            None
            if _fits_broadcast(df)
            else materialize(rows.groupBy(column(df.columns[0])).count())
        )

    joined_df = rows
    row_content = struct(*map(column, rows.columns)).cast("string")
    for lookup_df, key_counts in map_concurrently(
        rows.sparkSession, prepare_join, lookups
    ):
        if key_counts is None:
            joined_df = joined_df.join(
                broadcast(lookup_df), lookup_df.columns[0], "left"
            )
        else:
            joined_df = _join_salted(
                joined_df, lookup_df, lookup_df.columns[0], key_counts, [row_content]
            )
    return joined_df


def with_result_per_key(
    rows: DataFrame, keys: DataFrame, name: str, expr: Column
) -> DataFrame:
    """Add column ``name`` from an expensive expression that depends on a single key column of ``rows``.

    ``keys`` must contain every value of that column and no nulls. ``expr`` is evaluated once per key if the
    distinct keys can be broadcast, and once per row otherwise. ``rows`` is never shuffled.
    """
    distinct_keys = materialize(keys.distinct())
    if not _fits_broadcast(distinct_keys):
        return rows.withColumn(name, expr)
    results = broadcast(materialize(distinct_keys.withColumn(name, expr)))
    return rows.join(results, keys.columns, "left").select(
        *map(column, rows.columns), name
    )


def join_groups(
    rows: DataFrame, group_df: DataFrame, group_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group values back to rows with null-safe equality, so null is its own group as in ``groupBy``."""
    aliases = {name: f"_group_{index}" for index, name in enumerate(group_cols)}
    join_condition = F.expr(
        " AND ".join(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items())
    )
    return rows.join(group_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_key_count(
    rows: DataFrame, key: str, row_id: str, name: str, condition: Column | None = None
) -> DataFrame:
    """Add the row count for each row's key, or null if the key is null or the count is below two.

    Only rows matching ``condition`` are counted. A window over the key would send a hot key to a single
    task, so this uses partial aggregation before the shuffle and salts hot keys by ``row_id`` when joining back.
    """
    key_counts = (
        rows.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("_rows"),
            count_if(lit(True) if condition is None else condition).alias(name),
        )
        .where(col(name) > 1)
    )
    joined_df = join_summary(
        rows, key_counts, key, "_rows", [row_id], materialize_columns
    )
    return joined_df.select(*map(quoted, rows.columns), name)


def split_shared_amount(
    rows: DataFrame, amount: str, key: str, row_id: str
) -> DataFrame:
    """Divide ``amount`` by the number of non-null amounts with the same key. A null key yields null."""
    counted_df = with_key_count(rows, key, row_id, "_sharers", col(amount).isNotNull())
    amount_per_row = when(
        col(key).isNotNull(), col(amount) / coalesce("_sharers", lit(1))
    )
    return counted_df.withColumn(amount, amount_per_row).drop("_sharers")


def count_amounts(
    rows: DataFrame, amount: str, key: str, name: str = "amounts"
) -> DataFrame:
    """Count rows per key, excluding rows with a null key or ``amount``."""
    non_null_df = rows.where(column(key).isNotNull() & column(amount).isNotNull())
    return non_null_df.groupBy(column(key)).agg(count("*").alias(name))


def split_amount_by_counts(
    rows: DataFrame, counts: DataFrame, amount: str, entity_id: str, row_id: str
) -> DataFrame:
    """Divide ``amount`` by the per-key ``counts`` precomputed with :func:`count_amounts`.

    Unseen keys fall back to their number of distinct ``entity_id`` values with a non-null amount in ``rows``.
    """
    key = counts.columns[0]
    divisors = (
        rows.where(column(key).isNotNull() & column(amount).isNotNull())
        .groupBy(column(key))
        .agg(count_distinct(column(entity_id)).alias("_new"), count("*").alias("_rows"))
        .join(counts.toDF(key, "_known"), key, "left")
        .selectExpr(quoted(key), "_rows", "coalesce(_known, _new) AS _sharers")
    )
    joined_df = join_summary(rows, divisors, key, "_rows", [column(row_id)])
    return joined_df.withColumn(amount, try_divide(column(amount), "_sharers")).select(
        *map(column, rows.columns)
    )


def duplicate_key_rows(
    rows: DataFrame, key: str, row_id: str, name: str = "key_rows"
) -> DataFrame:
    """Return rows with duplicate keys, along with each key's row count."""
    return with_key_count(rows, key, row_id, name).where(col(name).isNotNull())


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row by ``order_cols`` (descending, nulls last).

    Spark applies the rank filter before the shuffle, so a hot key shuffles only one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[col(name).desc() for name in order_cols]
    )
    return (
        rows.withColumn("_age", row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    salt_cols: Sequence[Column | str],
) -> DataFrame:
    """Left-join ``lookup``, salting the hot keys found in ``key_counts``, a table of key and row count."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = key_counts.toDF("key", "size")
    (total_rows,) = key_counts.agg(F.sum("size")).first()
    hot_key_hashes = key_counts.where(
        col("size") > (total_rows or 0) / num_partitions
    ).select(xxhash64("key"))
    is_hot = column(key).isNull() | xxhash64(column(key)).isin(
        [digest for (digest,) in hot_key_hashes.collect()]
    )
    num_salts = when(is_hot, num_partitions).otherwise(1).cast("long")
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts))
    return salted_df.join(replicated_lookup, [key, "_salt"], "left").drop("_salt")


def _shuffle_join_hint(lookup: DataFrame) -> str:
    """Choose the join hint for a non-broadcast lookup. A shuffle hash join avoids sorting the larger side."""
    num_partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash"
        if _estimate_size_bytes(lookup) <= num_partitions * HASHED_PARTITION_BYTES
        else "merge"
    )


def _fits_broadcast(lookup: DataFrame) -> bool:
    row_limit = BROADCAST_LIMIT_BYTES // (_BYTES_PER_FIELD * len(lookup.columns)) + 1
    return (
        _estimate_size_bytes(lookup.coalesce(1).limit(row_limit))
        <= BROADCAST_LIMIT_BYTES
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    size_exprs = [str(_BYTES_PER_FIELD * len(table.columns))] + [
        f"coalesce(octet_length(cast({quoted(field.name)} AS string)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    ((size,),) = table.selectExpr(f"sum({' + '.join(size_exprs)})").collect()
    return size or 0
