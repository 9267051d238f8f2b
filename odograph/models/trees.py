"""Decision trees over binned features.

A tree cannot distinguish examples with identical bins, so they are pre-aggregated in one pass and
Spark ML fits the tree using their counts as weights. Training then iterates over a table whose size
is bounded by the bins, and the model does not depend on how the input was partitioned.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, coalesce, count, lit

from odograph.functions.columns import ColumnOrName, as_column
from odograph.schema import STATUSES
from odograph.storage import cached

SPEED_EDGES = (1, 5, 15, 30, 50, 70)

_TREE_PARAMS = {
    "maxDepth": 8,
    "minWeightFractionPerNode": 0.002,
    # High enough that Spark computes candidate splits from every row rather than a sample.
    "maxBins": 1024,
    "weightCol": "weight",
    "seed": 0,
}


def bucketize(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the bin index: the number of ascending ``edges`` <= ``value``, or -1 for null."""
    bin_index = sum((as_column(value) >= edge).cast("int") for edge in edges)
    return coalesce(bin_index, lit(-1))


def encode_status(status: ColumnOrName) -> Column:
    """Return the zero-based index of ``status`` in ``STATUSES``, or -1 if null or unknown."""
    position = array_position(lit(list(STATUSES)), as_column(status))
    return coalesce(position, lit(0)).cast("int") - 1


def fit_regressor(
    examples: DataFrame, features: Sequence[str], target: Column
) -> PipelineModel:
    """Fit a regression tree whose ``prediction`` is the mean ``target`` of each leaf."""
    weighted_examples = examples.groupBy(*features).agg(
        avg(target).alias("label"), count("*").alias("weight")
    )
    return _fit(DecisionTreeRegressor(**_TREE_PARAMS), weighted_examples, features)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: Column
) -> PipelineModel:
    """Fit a tree whose ``prediction`` is the most frequent zero-based ``label`` of each leaf."""
    weighted_examples = examples.groupBy(*features, label.alias("label")).agg(
        count("*").alias("weight")
    )
    tree = DecisionTreeClassifier(
        rawPredictionCol="", probabilityCol="", **_TREE_PARAMS
    )
    return _fit(tree, weighted_examples, features)


def _fit(
    tree: Estimator, weighted_examples: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Fit the tree, or return a model that always predicts 0 if the training set is empty."""
    with cached(weighted_examples):
        if weighted_examples.isEmpty():
            constant_predictor = SQLTransformer(
                statement="SELECT *, 0D AS prediction FROM __THIS__"
            )
            return PipelineModel([constant_predictor])
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        return Pipeline(stages=[assembler, tree]).fit(weighted_examples)
