"""Hash-based fingerprints for comparing groups of rows without shuffling the rows themselves."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, as_column

_HASH_FIELDS = ("first", "second")


def row_fingerprint(*columns: ColumnOrName) -> Column:
    """Return a struct of two differently seeded 64-bit hashes of the given non-null columns."""
    return F.struct(
        *(F.xxhash64(F.lit(field), *columns).alias(field) for field in _HASH_FIELDS)
    )


def multiset_fingerprint(row_hash: ColumnOrName) -> Column:
    """Aggregate row fingerprints so that groups with the same multiset of rows compare equal.

    The result is an exact sum, so it is order-independent and allows partial aggregation before
    the shuffle. With 128 bits, the collision probability is negligible at any data size.
    """
    row_hash = as_column(row_hash)
    return F.struct(
        *(
            F.sum(row_hash[field].cast("decimal(20, 0)")).alias(field)
            for field in _HASH_FIELDS
        )
    )
