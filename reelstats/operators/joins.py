"""Many-to-one joins for fact tables with skewed join keys.

All joins are null-safe (null keys match each other), because a missing channel is reported as a
separate channel. Filter null keys out of the lookup if they must not match.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelstats.storage.scratch import stage_with_metrics

# Maximum size, measured as JSON text, of a DataFrame that is broadcast or handled by one task.
SMALL_BYTES = 16 * 1024 * 1024
# Target number of fact rows per salt value.
ROWS_PER_SALT = 50_000
# Salt at most this many of the largest keys. Any other key has under 1/MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can broadcast a small lookup or split skewed keys.

    Spark splits a skewed partition only if both sides come straight from a shuffle and no later
    step relies on the join's partitioning, which rules out a plain join to an aggregate on the
    same keys. A null-safe join shuffles on derived key expressions, so it always qualifies.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def is_small(*staged_dfs: DataFrame) -> bool:
    """Check if staged tables total at most `SMALL_BYTES` uncompressed. Runs an extra Spark job."""
    sizes = reduce(
        DataFrame.union,
        [df.select(_estimate_row_bytes().alias("size")) for df in staged_dfs],
    )
    return (sizes.agg(F.sum("size")).first()[0] or 0) <= SMALL_BYTES


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a staged lookup if it is small. A large one uses a shuffle join."""
    return broadcast(staged_df) if is_small(staged_df) else staged_df


class StagedLookup(NamedTuple):
    """A staged table and the metrics collected while writing it."""

    table: DataFrame
    row_count: int
    small: bool

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small."""
        return broadcast(self.table) if self.small else self.table


def stage_lookup(df: DataFrame, label: str) -> StagedLookup:
    """Stage the lookup side of a join and check its size against `SMALL_BYTES` in the same pass."""
    return stage_with_lookup(df, label, lit(True))[1]


def stage_with_lookup(
    df: DataFrame, label: str, predicate: Column
) -> tuple[DataFrame, StagedLookup]:
    """Stage a table of any size and measure rows matching `predicate` as a lookup, in one pass."""
    metrics = count_if(predicate), F.sum(when(predicate, _estimate_row_bytes()))
    table, (row_count, size) = stage_with_metrics(df, label, *metrics)
    return table, StagedLookup(
        table.filter(predicate), row_count, (size or 0) <= SMALL_BYTES
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str,
    spread_by: str | Column,
) -> DataFrame:
    """Join facts to their own aggregate, whose `weight` column holds the row count per key.

    Fact rows with a skewed key are salted by the hash of `spread_by`, with the number of salts
    proportional to the key's row count. Only the lookup rows for those keys are replicated.
    """
    skewed_keys = broadcast(
        lookup.filter(col(weight) > ROWS_PER_SALT)
        .select(*keys, ceil(col(weight) / ROWS_PER_SALT).alias("_salts"))
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    salt_count = coalesce("_salts", lit(1))
    salted_facts = lookup_join(facts, skewed_keys, keys, "left").select(
        *facts.columns, pmod(xxhash64(spread_by), salt_count).alias("_salt")
    )
    salted_lookup = lookup_join(lookup, skewed_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), salt_count - 1)).alias("_salt")
    )
    return lookup_join(salted_facts, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def summary_join(
    facts: DataFrame,
    summary: StagedLookup,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str,
    spread_by: str | Column,
) -> DataFrame:
    """Broadcast a small summary to avoid shuffling the facts, or fall back to `salted_join`."""
    if summary.small:
        return lookup_join(facts, summary.join_side, keys, how)
    return salted_join(
        facts, summary.table, keys, how, weight=weight, spread_by=spread_by
    )


def _estimate_row_bytes() -> Column:
    return octet_length(to_json(struct("*")))
