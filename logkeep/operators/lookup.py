"""Join a large, potentially skewed table to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from logkeep.session import materialize, materialize_and_measure

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.logkeep.broadcastBytes", str(64 << 20))
ROWS_PER_SALT = ("spark.logkeep.rowsPerSalt", "2000000")

_SAMPLED_ROWS_PER_SALT = 100


class Lookup:
    """A lookup table that is materialized and sized once, and can then be joined to any number of large tables.

    If it fits the broadcast threshold, it is broadcast to avoid shuffling the large side. Adaptive query
    execution would make the same choice, but only after that shuffle. Otherwise the skewed keys of
    the large side are salted, each in proportion to its row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str] = ("source",)):
        self.table, size = materialize_and_measure(
            table, F.expr(f"coalesce(sum({_size_estimate_sql(table.schema)}), 0)")
        )
        self.keys = list(keys)
        self.is_empty = size == 0
        self._fits_broadcast = size <= int(
            table.sparkSession.conf.get(*BROADCAST_BYTES)
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        salted_keys = F.broadcast(self._salted_keys(df))
        num_salts = F.coalesce("_salts", F.lit(1))
        # Salting by partition ID spreads even identical rows and, unlike a random salt, is stable across retries.
        left = df.join(salted_keys, self.keys, "left").withColumn(
            "_salt", F.spark_partition_id() % num_salts
        )
        salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
        right = self.table.join(salted_keys, self.keys, "left").withColumn(
            "_salt", salt_values
        )
        return (
            left.drop("_salts")
            .join(right.drop("_salts"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )

    def _salted_keys(self, df: DataFrame) -> DataFrame:
        """Detect skewed keys from a sample. Keys that the sample misses are still joined, without salting.

        Each salted key represents millions of rows, which bounds the size of the result.
        """
        rows_per_salt = int(df.sparkSession.conf.get(*ROWS_PER_SALT))
        fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
        num_salts = F.ceil(F.count("*") / (fraction * rows_per_salt)).cast("int")
        salt_counts = (
            df.select(*self.keys)
            .sample(fraction, seed=0)
            .groupBy(*self.keys)
            .agg(num_salts.alias("_salts"))
        )
        return materialize(salt_counts.filter("_salts > 1"))


def _size_estimate_sql(data_type: DataType, path: Sequence[str] = ()) -> str:
    """Build a SQL expression that estimates the per-row size in bytes of the value at ``path``."""
    column = ".".join(f"`{name.replace('`', '``')}`" for name in path)
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _size_estimate_sql(field.dataType, [*path, field.name])
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType | MapType):
        return f"IF({column} IS NULL, 8, 24 + 8L * size({column}) + octet_length(string({column})))"
    return (
        f"8 + coalesce(octet_length({column}), 0)"
        if isinstance(data_type, StringType | BinaryType)
        else "8"
    )
