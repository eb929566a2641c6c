"""Joins between a large, skewed DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tickloom.operators.skew import get_split_count
from tickloom.storage import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `df` with a materialized `lookup_df` that has no nested columns.

    The lookup table is broadcast if its estimated size is within `broadcast_limit`. Otherwise this
    is a shuffle join in which hot keys are salted by the `spread_by` columns and their lookup rows
    are replicated per salt. A streaming `df` cannot be counted, so pass a materialized DataFrame
    with a similar key distribution as `keyed_like`.
    """
    if _estimate_size_bytes(lookup_df) <= broadcast_limit:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = F.broadcast(
        _find_hot_keys(df if keyed_like is None else keyed_like, keys)
    )
    num_salts = F.coalesce("salts", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted = with_salt(df, F.pmod(F.hash(*spread_by), num_salts))
    replicated = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a flat, materialized `df` if its estimated size fits `max_bytes`."""
    return F.broadcast(df) if _estimate_size_bytes(df) <= max_bytes else df


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with more rows than one even split, with the number of splits needed as `salts`.

    The number of hot keys is bounded by the split count.
    """
    rows_per_split = df.count() // get_split_count(df) + 1
    hot_keys = df.groupBy(*keys).count().filter(f"count > {rows_per_split}")
    return materialize(
        hot_keys.selectExpr(*keys, f"int(ceil(count / {rows_per_split})) AS salts"),
        "hot-keys",
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
