"""Many-to-one joins in which a few keys own a large part of the rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from math import ceil, log2
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

# A key with no more rows than this is never spread over several tasks.
ROWS_PER_PIECE = 20_000

# The hot keys are cut into about this many pieces at most, all together. That bounds both the list of
# hot keys and the rows that replication adds, and leaves no key with more than one such piece of the data.
MAX_SALTS = 8192


@dataclass(frozen=True)
class Salting:
    """The hashes of the hot keys, by the number of pieces that such a key is cut into."""

    hot: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def measure(cls, rows: DataFrame, key: str) -> Self:
        """Find the hot values of a column. This runs a job, so the rows should be cheap to read again."""
        return cls._from_hashes(
            rows.groupBy(xxhash64(key).alias("hash")).agg(count("*").alias("size"))
        )

    @classmethod
    def from_sizes(cls, sizes: DataFrame, key: str, size: str) -> Self:
        """Find the hot keys in a table that already has one row and one size per key."""
        return cls._from_hashes(
            sizes.select(xxhash64(key).alias("hash"), col(size).alias("size"))
        )

    @classmethod
    def _from_hashes(cls, sizes: DataFrame) -> Self:
        largest = (
            sizes.filter(col("size") > ROWS_PER_PIECE)
            .orderBy(desc("size"))
            .limit(MAX_SALTS)
            .collect()
        )
        piece = max(sum(key.size for key in largest) / MAX_SALTS, ROWS_PER_PIECE)
        hot = defaultdict(list)
        for key in largest:
            if key.size > piece:
                hot[2 ** ceil(log2(key.size / piece))].append(key.hash)
        return cls(hot)

    def is_hot(self, key: str) -> Column:
        """Whether a row has a hot key. There must be at least one."""
        return _is_hash_in(key, chain.from_iterable(self.hot.values()))

    def join_keys(self, key: str) -> list[str]:
        """The columns on which scattered and replicated rows meet."""
        return [key, "salt"] if self.hot else [key]

    def scatter(self, rows: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
        """Give each row of a hot key one piece. The columns ``by``, or else all, decide it, so retries agree."""
        if not self.hot:
            return rows
        # A salt that might be null would make a join filter on it, and so compute its columns a second time.
        return rows.withColumn(
            "salt", zeroifnull(pmod(F.hash(*by or rows.columns), self._pieces_of(key)))
        )

    def replicate(self, lookup: DataFrame, key: str) -> DataFrame:
        """Repeat the row of a hot key for every piece."""
        if not self.hot:
            return lookup
        return lookup.withColumn(
            "salt", explode(sequence(lit(0), self._pieces_of(key) - 1))
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """An inner or left join to a lookup table, of rows that differ in the columns ``by`` or else in any."""
        scattered = self.scatter(rows, key, by)
        replicated = self.replicate(lookup, key)
        return scattered.join(replicated, self.join_keys(key), how).drop("salt")

    def _pieces_of(self, key: str) -> Column:
        pieces = when(~self.is_hot(key), 1)
        for number, hashes in self.hot.items():
            pieces = pieces.when(_is_hash_in(key, hashes), number)
        return pieces


def with_share(counts: DataFrame, **keys: str) -> DataFrame:
    """Add, under each given name, ``cnt`` as a share of the total of all rows with the same key.

    The counts are read several times, so they should be materialized.
    """
    result = counts
    for name, key in keys.items():
        totals = counts.groupBy(key).agg(F.sum("cnt").alias(name))
        joined = Salting.measure(counts, key).join(result, totals, key)
        result = joined.select(*result.columns, (col("cnt") / col(name)).alias(name))
    return result


def _is_hash_in(key: str, hashes: Iterable[int]) -> Column:
    return expr(f"xxhash64(`{key}`) IN ({', '.join(map(str, hashes))})")
