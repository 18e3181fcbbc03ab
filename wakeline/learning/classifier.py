"""Train, save, apply and evaluate a random forest, with the train/test split made by vessel."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.geo import is_finite
from wakeline.plans.lineage import computed_once
from wakeline.plans.sizing import get_shuffle_partitions
from wakeline.sources.folder import Folder

_CLASSES_FILE = "classes.json"
_MISSING_VALUE = -1.0
_MIN_EXAMPLES_PER_TASK = 2000


def is_held_out() -> Column:
    """Return whether the MMSI ends in 7, 8 or 9. Splitting by fix would leak each track into the test set."""
    return F.right("mmsi", F.lit(1)).isin("7", "8", "9")


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble non-negative features into an array, replacing missing or infinite values with -1."""
    values = F.array(*(value.cast("double") for value in features.values()))
    return F.transform(
        values, lambda value: F.when(is_finite(value), value).otherwise(_MISSING_VALUE)
    )


@dataclass(frozen=True)
class Classifier:
    """A random forest and its class labels. `forest` is None if training saw fewer than two classes."""

    classes: list
    forest: RandomForestClassificationModel | None

    @classmethod
    def train(
        cls,
        df: DataFrame,
        label_col: str,
        model_dir: str,
        *,
        trees: int,
        depth: int,
        max_classes: int = 256
    ) -> "Classifier":
        """Train on the rows of `df(held_out, features, <label_col>)` that are labelled and not held out.

        Only the `max_classes` most frequent labels are used, so that misspellings cannot inflate the model. Rows with
        rarer labels can still be classified. Saves the model to `model_dir` and returns the reloaded copy.
        """
        train_df = df.where(~F.col("held_out") & F.col(label_col).isNotNull()).select(
            "features", label_col
        )
        counts = dict(
            train_df.groupBy(label_col)
            .count()
            .orderBy(F.desc("count"), label_col)
            .take(max_classes)
        )
        classes = sorted(counts)
        if len(classes) < 2:
            return cls(classes, None)
        train_df = train_df.where(F.col(label_col).isin(classes))
        # Bootstrap sampling depends on row order, so partition and sort by value to make training deterministic.
        num_partitions = min(
            sum(counts.values()) // _MIN_EXAMPLES_PER_TASK + 1,
            get_shuffle_partitions(df.sparkSession),
        )
        train_df = computed_once(
            train_df.repartition(num_partitions, "features").sortWithinPartitions(
                "features", label_col
            )
        )
        label_index = F.array_position(F.lit(classes), F.col(label_col)) - 1.0
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
        ).fit(
            train_df.select(
                array_to_vector("features").alias("features"),
                label_index.alias("label", metadata=metadata),
            )
        )
        forest.write().overwrite().save(model_dir)
        Folder(df.sparkSession, model_dir).write_note(
            _CLASSES_FILE, json.dumps(classes)
        )
        return cls.load(df.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Classifier":
        classes = json.loads(Folder(spark, model_dir).read_note(_CLASSES_FILE))
        return cls(classes, RandomForestClassificationModel.load(model_dir))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `predicted` class (null if there are no classes) and the class probabilities as `chances`."""
        if self.forest is None:
            default_class = self.classes[0] if self.classes else None
            return df.withColumns(
                {"predicted": F.lit(default_class), "chances": F.array(F.lit(1.0))}
            )
        scored = self.forest.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        return scored.withColumns(
            {
                "predicted": F.get(
                    F.lit(self.classes), F.col("prediction").cast("int")
                ),
                "chances": vector_to_array("probability"),
            }
        )


def held_out_report(
    scored: DataFrame, label_col: str, **predictions_by_method: Column
) -> DataFrame:
    """Compute precision and recall per `method` and `class` on the labelled held-out rows.

    The row with a null class aggregates all classes, so its precision and recall equal the accuracy.
    """
    prediction_structs = [
        F.struct(
            F.lit(name).alias("method"), predicted.cast("string").alias("predicted")
        )
        for name, predicted in predictions_by_method.items()
    ]
    actual = F.col("actual")
    predicted = F.col("predicted")
    class_col = F.col("class")
    true_positives = F.count_if("is_hit")
    support = F.count_if("is_actual")
    return (
        scored.where(F.col("held_out") & F.col(label_col).isNotNull())
        .select(
            F.col(label_col).cast("string").alias("actual"),
            F.inline(F.array(*prediction_structs)),
        )
        .withColumn(
            "class",
            F.explode(F.array_compact(F.array_distinct(F.array(actual, predicted)))),
        )
        .withColumns(
            {
                "is_hit": actual == predicted,
                "is_actual": actual == class_col,
                "is_named": predicted == class_col,
            }
        )
        .groupingSets([["method", "class"], ["method"]], "method", "class")
        .agg(
            support.alias("cases"),
            F.try_divide(true_positives, F.count_if("is_named")).alias("precision"),
            F.try_divide(true_positives, support).alias("recall"),
        )
    )
