"""Skew-tolerant joins between a fact table and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewake.operators import frames
from ratewake.operators.frames import (
    broadcast_or_merge,
    named,
    salt_column,
    size_in_bytes,
    unique_column_name,
)
from ratewake.session import materialize_and_measure


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with a known size and few rows per join key."""

    rows: DataFrame
    count: int
    size: int
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, /, **metrics: Column) -> "Lookup":
        """Materialize ``df`` and store the values of any additional aggregate ``metrics`` in ``measured``."""
        materialized, stats = materialize_and_measure(
            df, _count=F.count("*"), _size=size_in_bytes(df, *df.columns), **metrics
        )
        return cls(
            materialized,
            stats["_count"],
            stats["_size"],
            {name: stats[name] for name in metrics},
        )

    @property
    def is_small(self) -> bool:
        return self.size <= frames.MAX_BROADCAST_BYTES

    def renamed(self, **renames: str) -> "Lookup":
        return replace(
            self,
            rows=self.rows.toDF(
                *(renames.get(name, name) for name in self.rows.columns)
            ),
        )

    def join(
        self,
        facts: DataFrame,
        on: str | Sequence[str],
        how: str = "left",
        *,
        spread_by: Column | str,
        match_nulls: bool = False,
    ) -> DataFrame:
        """Join ``facts`` (the left side) to this table without sending all rows of a hot key to one task.

        A small table is broadcast, so the facts are not shuffled. Otherwise the facts are salted by
        ``spread_by``, which should vary within a key, and each lookup row is replicated only to the salts
        that occur for its key. Finding those salts evaluates the facts' join keys a second time.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        value_columns = [name for name in self.rows.columns if name not in join_keys]

        def join_on_keys(
            left: DataFrame, right: DataFrame, keys: list[str], join_type: str
        ) -> DataFrame:
            aliases = {
                key: unique_column_name(f"key{index}", left, right)
                for index, key in enumerate(keys)
            }
            key_pairs = [(named(key), col(alias)) for key, alias in aliases.items()]
            conditions = [
                lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs
                for lhs, rhs in key_pairs
            ]
            renamed = right.select(
                *(named(key).alias(alias) for key, alias in aliases.items()),
                *map(named, value_columns),
            )
            return left.join(
                broadcast_or_merge(renamed, self.size), conditions, join_type
            ).drop(*aliases.values())

        if self.is_small:
            return join_on_keys(facts, self.rows, join_keys, how)
        salt = unique_column_name("salt", facts, self.rows)
        salted_facts = facts.withColumn(salt, salt_column(facts, spread_by))
        salted_lookup = join_on_keys(
            salted_facts.select(*map(named, join_keys), salt).distinct(),
            self.rows,
            join_keys,
            "inner",
        )
        return join_on_keys(salted_facts, salted_lookup, [*join_keys, salt], how).drop(
            salt
        )
