"""Multiclass gradient-boosted trees using one-vs-rest binary MLlib models."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit

from coverloom.learning.classifier import Classifier, TrainingSet
from coverloom.learning.trees import saved_nodes
from coverloom.operators.sampling import SEED
from coverloom.runtime import run_in_parallel, union_all


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 15
    max_depth: int = 4
    learning_rate: float = 0.2
    seed: int = SEED


def fit_boosted_trees(
    train_set: TrainingSet, settings: BoostingSettings = BoostingSettings()
) -> Classifier:
    """Fit one-vs-rest models in parallel. Each tree scores only its class; prediction takes the largest margin."""
    spark = train_set.samples.sparkSession
    train_df = train_set.vectors()
    class_codes = range(len(train_set.classes))

    def fit_binary_model(code: int) -> DataFrame:
        estimator = GBTClassifier(
            maxIter=settings.n_trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
        model = estimator.fit(
            train_df.selectExpr("features", f"double(label = {code}) AS label")
        )
        margin = col("prediction") * get(lit(model.treeWeights), col("tree"))
        votes = array(
            *[margin if other_code == code else lit(0.0) for other_code in class_codes]
        )
        return saved_nodes(spark, model).withColumns(
            {"votes": votes, "tree": col("tree") * len(class_codes) + code}
        )

    nodes = union_all(
        run_in_parallel(
            spark, [partial(fit_binary_model, code) for code in class_codes]
        )
    )
    return Classifier(
        nodes.drop("prediction", "statistics"),
        train_set.features,
        train_set.classes,
        asdict(settings),
    )
