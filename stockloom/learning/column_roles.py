"""Classify the role of each column in a delivered file using only its cell values.

Headers of accepted files provide the training labels. Headers are never used as features, since
they are exactly what is invalid in the files being repaired.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockloom.functions.quantities import parse_quantity
from stockloom.layout import (
    CATALOG_HEADERS,
    ONE_SIZE_HEADER,
    STYLE_HEADER,
    TOTAL_HEADER,
)
from stockloom.operators.deliveries import STOCK_TAB

# Roles that must be unique within a file, mapped to their canonical headers.
STOCK_ROLES = {
    "style": STYLE_HEADER,
    "one_size": ONE_SIZE_HEADER,
    "total": TOTAL_HEADER,
}
CATALOG_ROLES = {name: CATALOG_HEADERS[name] for name in ("handle", "title", "sku")}
ROLES = (*STOCK_ROLES, "size", *CATALOG_ROLES, "option_name", "option_value", "other")

# Each feature is averaged over the non-empty cells of a column.
_CELL_FEATURES = {
    "numeric": "number IS NOT NULL",
    "text_length": "length(cell)",
    "has_digit": r"cell RLIKE r'\d'",
    "has_hyphen": "contains(cell, '-')",
    "has_space": "contains(trim(cell), ' ')",
    "has_upper_case": "cell != lower(cell)",
    "has_lower_case": "cell != upper(cell)",
    "code_before_hyphen": r"cell RLIKE r'\A[^-]*\d[^-]*-'",
    "sums_the_others": "2 * number = record_sum",
    "counts_in_record": "record_numbers",
}
_FEATURES = (
    *_CELL_FEATURES,
    "is_stock",
    "filled",
    "varied",
    "first_count",
    "last_count",
)


def profile_columns(records_df: DataFrame) -> DataFrame:
    """Compute one feature row per file and 1-based ``column_no`` from the records' ``cells``.

    ``repeats_previous`` flags columns that duplicate the column to their left.
    """
    cells_df = (
        records_df.withColumn("numbers", F.transform("cells", parse_quantity))
        .selectExpr(
            "*",
            "aggregate(numbers, 0D, (total, n) -> total + coalesce(n, 0)) AS record_sum",
            "size(array_compact(numbers)) AS record_numbers",
        )
        .selectExpr("*", "posexplode(cells) AS (index, cell)")
        .selectExpr("*", "numbers[index] AS number", "index + 1 AS column_no")
    )
    profiles_df = cells_df.groupBy("file_id", "tab_name", "column_no").agg(
        F.expr("avg(int(cell != '')) AS filled"),
        F.expr("every(cell <=> get(cells, index - 1)) AS repeats_previous"),
        F.expr("coalesce(stddev(length(cell)) FILTER (WHERE cell != ''), 0) AS varied"),
        *(
            F.expr(
                f"coalesce(avg(double({sql})) FILTER (WHERE cell != ''), -1) AS {name}"
            )
            for name, sql in _CELL_FEATURES.items()
        ),
    )
    quantity_column_sql = "if(filled = 0 OR numeric >= 0.5, column_no, NULL)"
    return profiles_df.selectExpr(
        "*",
        f"tab_name = '{STOCK_TAB}' AS is_stock",
        f"column_no <=> min({quantity_column_sql}) OVER (PARTITION BY file_id) AS first_count",
        f"column_no <=> max({quantity_column_sql}) OVER (PARTITION BY file_id) AS last_count",
    )


def fit_role_classifier(profiles_df: DataFrame, seed: int) -> PipelineModel:
    """Fit a random forest on column profiles whose header (``given``) is known to be valid."""
    label = F.array_position(F.lit(list(ROLES)), _role_from_header()) - 1
    metadata = {"ml_attr": {"type": "nominal", "vals": list(ROLES)}}
    train_df = profiles_df.select(
        *_FEATURES, label.cast("double").alias("label", metadata=metadata)
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=20, maxDepth=9, featureSubsetStrategy="0.5", seed=seed
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_column_roles(model: PipelineModel, profiles_df: DataFrame) -> DataFrame:
    """Add the predicted ``role`` and the model's ``confidence`` to each column profile.

    If several columns are predicted to have the same unique role, the one with the highest
    confidence keeps it. In a stock file the others fall back to ``size``, so that no stock is
    lost. Blank catalog columns are assigned ``other``.
    """
    predictions_df = model.transform(profiles_df).select(
        *profiles_df.columns,
        F.lit(list(ROLES))[F.col("prediction").cast("int")].alias("role"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    role = F.col("role")
    role_window = Window.partitionBy("file_id", "role").orderBy(
        F.desc("confidence"), "column_no"
    )
    is_top_ranked = F.row_number().over(role_window) == 1
    stock_role = F.when(role.isin(*STOCK_ROLES) & is_top_ranked, role).otherwise("size")
    keeps_role = (role.isin(*CATALOG_ROLES) & is_top_ranked) | role.startswith("option")
    catalog_role = F.when(keeps_role & (F.col("filled") > 0), role).otherwise("other")
    return predictions_df.withColumn(
        "role", F.when(F.col("is_stock"), stock_role).otherwise(catalog_role)
    )


def _role_from_header() -> Column:
    source_header = F.col("given")

    def match_headers(roles: dict[str, str]) -> list[Column]:
        return [F.when(source_header == header, role) for role, header in roles.items()]

    catalog_role = F.coalesce(
        *match_headers(CATALOG_ROLES),
        F.when(source_header.like("Option_ Name"), "option_name"),
        F.when(source_header.like("Option_ Value"), "option_value"),
        F.lit("other"),
    )
    stock_role = F.coalesce(*match_headers(STOCK_ROLES), F.lit("size"))
    return F.when(F.col("is_stock"), stock_role).otherwise(catalog_role)
