"""Select rows from groups of any size, with a map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.text import ColumnOrName, quoted


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, ordered by the SQL expressions in ``order_by``.

    Nulls sort first, but must not occur if there is only one expression.
    """
    return _select_row_per_group(df, keys, "min_by", order_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group; see :func:`first_per_group`."""
    return _select_row_per_group(df, keys, "max_by", order_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    The filter directly follows the window so that Spark plans a group limit on both sides of the
    shuffle. This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {n}")


def _select_row_per_group(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    # Columns inside the struct are not pruned, so all consumers of the result reuse one shuffle.
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({value_columns}), ({', '.join(order_by)})) AS picked"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "picked.*")
