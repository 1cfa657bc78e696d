"""Classifiers for the churn model, with their hyperparameters."""

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from tillworks.ml.split import SEED


def build_random_forest(
    num_trees: int = 100, max_depth: int = 6, seed: int = SEED
) -> RandomForestClassifier:
    """Build the production classifier. With so few features, deeper trees only overfit."""
    return RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=5, seed=seed
    )


def build_gbt_classifier(
    num_trees: int = 12, max_depth: int = 3, seed: int = SEED
) -> GBTClassifier:
    """Build a gradient-boosted challenger to the random forest."""
    return GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minInstancesPerNode=5,
        seed=seed,
    )
