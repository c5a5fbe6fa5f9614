"""Train a classifier on human reviews to match differently spelled SKUs of the same item.

A pair's features are the differences between its product codes and the combination of its size
spellings. Rules such as ``MED`` meaning ``M``, or a letter O for a zero being harmless while a
different digit is not, are not hard-coded: each kind of difference is a feature whose weight is
learned from the labels.
"""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.functions.skus import to_fuzzy_match_key, normalize_sku, strip_annotation
from stockloom.functions.text import or_empty
from stockloom.functions.times import timestamp_ntz_literal
from stockloom.sources.folders import Folder
from stockloom.sources.inputs import InputTables
from stockloom.sources.loads import FULL_LOAD, get_latest_folder, write_load
from stockloom.sources.scratch import materialize, output_folder

DEFAULT_CUTOFF = datetime(2024, 3, 1)

_MODEL_FOLDER = "sku_match_model"

# Size of the feature hashing space, large enough that even rare size systems get their own weights.
DEFAULT_NUM_FEATURES = 2**16

# A size is the letters at the end of a SKU, or a short number with any letters after a separator.
_SIZE_SUFFIX_PATTERN = (
    r"(?:(?<=[^\p{L}\p{N}])\p{N}{1,2}(?:[.,]\p{N})?\p{L}*+|(?<!\p{L})\p{L}++)\z"
)


def learn_sku_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Train on labeled pairs before the cutoff, save the model and score the later pairs."""
    reviews = InputTables(spark, data_dir).table("match_reviews")
    is_before_cutoff = F.col("proposed_at") < timestamp_ntz_literal(cutoff)
    model = fit_matcher(
        reviews.where(is_before_cutoff & F.isnotnull("same_item")), num_features
    )
    model_folder = output_folder(spark, output_dir) / _MODEL_FOLDER
    write_load(model_folder, FULL_LOAD, lambda load_folder: model.save(load_folder.uri))
    scored = score_pairs(model, reviews.where(~is_before_cutoff))
    return scored.select("review_id", "feed_id", "score", "same_item")


def load_matcher(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model saved by :func:`learn_sku_matches` in ``output_dir``."""
    return PipelineModel.load(
        get_latest_folder(Folder(spark, output_dir) / _MODEL_FOLDER).uri
    )


def fit_matcher(
    labeled_pairs: DataFrame, num_features: int = DEFAULT_NUM_FEATURES
) -> PipelineModel:
    """Fit a logistic regression for ``same_item`` on pairs of ``stock_sku`` and ``catalog_sku``."""
    # Aggregate pairs with the same features and label into one weighted example.
    example_counts = (
        _with_pair_features(labeled_pairs)
        .groupBy("traits", F.expr("int(same_item) AS label"))
        .count()
    )
    # Add one example per class as a prior, so the model predicts 0.5 without training data.
    prior = labeled_pairs.sparkSession.sql(
        "VALUES (array(''), 0, 1L), (array(''), 1, 1L)"
    )
    examples = materialize(example_counts.union(prior))
    encoder = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    # This L2 penalty equals a standard normal prior on each weight, for any training set size.
    reg_param = 1 / examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count", regParam=reg_param, standardization=False, tol=1e-4
    )
    return PipelineModel([encoder, regression.fit(encoder.transform(examples))])


def score_pairs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add ``score``, the probability that ``stock_sku`` and ``catalog_sku`` are the same item."""
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(_with_pair_features(pairs)).select(
        *pairs.columns, probability.alias("score")
    )


def _with_pair_features(pairs: DataFrame) -> DataFrame:
    sku_parts = {}
    for side in ("stock", "catalog"):
        sku = strip_annotation(normalize_sku(or_empty(f"{side}_sku")))
        sku_parts[f"{side}_size"] = F.regexp_extract(sku, _SIZE_SUFFIX_PATTERN, 0)
        sku_parts[f"{side}_code"] = to_fuzzy_match_key(
            F.regexp_replace(sku, _SIZE_SUFFIX_PATTERN, "")
        )

    def codes_equal_expr(template: str) -> str:
        return f"{template.format('stock_code')} = {template.format('catalog_code')}"

    edit_features = [
        "distance",
        "sign(length(catalog_code) - length(stock_code))",
        codes_equal_expr("sort_array(split({}, ''))"),
        codes_equal_expr(r"regexp_replace({}, r'(.)\1+', '$1')"),
        codes_equal_expr(r"regexp_replace({}, r'\d', '')"),
    ]
    feature_exprs = [
        "concat('sizes ', stock_size, ' ', catalog_size)",
        "concat('same size ', stock_size = catalog_size)",
        "concat('distance ', distance)",
        "concat('distance about ', int(log2(distance + 1)))",
        f"concat('edit ', string(struct({', '.join(edit_features)})))",
    ]
    return (
        pairs.withColumns(sku_parts)
        .selectExpr("*", "levenshtein(stock_code, catalog_code) AS distance")
        .selectExpr("*", f"array({', '.join(feature_exprs)}) AS traits")
    )
