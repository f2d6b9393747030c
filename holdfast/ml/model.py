"""Training, scoring and persistence for the gradient-boosted churn classifier."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from math import ceil
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.labels import CHURNED, LABEL
from holdfast.functions.text import map_lookup
from holdfast.ml.features import (
    MODEL_FEATURES,
    balanced_class_weight,
    fill_missing_features,
    require_both_classes,
)
from holdfast.ml.splits import Examples
from holdfast.sources.scratch import scratch_checkpoint
from holdfast.sources.versions import Versions

MODEL = "churn_model"
PROBABILITY = "churn_probability"

# A customer is predicted to churn if its probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

# Target rows per task. Training makes hundreds of passes, so partitions must be large enough to
# outweigh scheduling overhead but small enough to stay in memory between passes.
TASK_ROWS = 100_000

_ROW_KEY = ("customer_id",)


class MissingModelError(LookupError):
    """Raised when no readable model exists at the requested location."""


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. The default depth is the one ``churn_model_tuning`` selects."""

    trees: int = 100
    learning_rate: float = 0.04
    max_depth: int = 3
    min_leaf_rows: int = 20
    seed: int = 90


DEFAULT_BOOSTING = Boosting()


@dataclass(frozen=True)
class ChurnModel:
    """A fitted Spark ML pipeline with its ordered features, hyperparameters and mart vintage.

    A saved model has a ``name`` such as ``churn_model@2``, which its copies retain.
    """

    pipeline: PipelineModel
    features: tuple[str, ...]
    settings: Boosting
    vintage: tuple = ()
    validation_auc: float | None = None
    name: str = ""

    @property
    def trees(self) -> GBTClassificationModel:
        return self.pipeline.stages[-1]

    def encoded_inputs(self) -> dict[str, Column]:
        """Return an expression per feature, with categorical values mapped to their indices."""
        inputs = {name: F.col(name) for name in self.features}
        for indexer in self.pipeline.stages[:-2]:
            name, indices = indexer.getInputCol(), {
                category: i for i, category in enumerate(indexer.labels)
            }
            inputs[name] = map_lookup(F.col(name), indices, default=len(indices))
        return inputs

    def score(
        self,
        df: DataFrame,
        into: str = PROBABILITY,
        inputs: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the churn probability to a batch or streaming ``df``, preserving existing columns.

        Features are read from columns of the same name unless overridden by an expression in
        ``inputs``. Numeric nulls are treated as 0.
        """
        feature_exprs = {name: F.col(name) for name in self.features} | dict(
            inputs or {}
        )
        feature_cols = (expr.alias(name) for name, expr in feature_exprs.items())
        # Alias the caller's columns individually so that Spark can still prune unused ones.
        passthrough_cols = (F.col(name).alias(f"_own_{name}") for name in df.columns)
        restored_cols = (F.col(f"_own_{name}").alias(name) for name in df.columns)
        prepared_df = fill_missing_features(
            df.select(*passthrough_cols, *feature_cols), self.features
        )
        probability = vector_to_array(F.col("probability"))[CHURNED]
        return self.pipeline.transform(prepared_df).select(
            *restored_cols, probability.alias(into)
        )

    def loss_by_tree_count(self, examples: Examples) -> list[float]:
        """Compute the class-balanced mean log loss on ``examples`` after each tree, in one pass."""
        weighted_df = examples.rows.withColumn(
            "weight", balanced_class_weight(examples.sizes)
        )
        features_df = PipelineModel(self.pipeline.stages[:-1]).transform(weighted_df)
        # Spark reports the deviance, which is twice the log loss.
        return [
            deviance / 2 for deviance in self.trees.evaluateEachIteration(features_df)
        ]

    def first_trees(self, n_trees: int) -> "ChurnModel":
        """Return a copy truncated to ``n_trees`` trees, equivalent to fitting only that many."""
        *feature_stages, gbt_model = self.pipeline.copy().stages
        # Spark ML can only construct a model from existing trees on the JVM side.
        java_model = gbt_model._java_obj
        truncated_model = gbt_model.copy({gbt_model.maxIter: n_trees})
        trees = java_model.trees()[:n_trees]
        weights = java_model.treeWeights()[:n_trees]
        truncated_model._java_obj = gbt_model._new_java_obj(
            java_model.getClass().getName(),
            gbt_model.uid,
            trees,
            weights,
            gbt_model.numFeatures,
        )
        truncated_model._transfer_params_to_java()
        settings = replace(self.settings, trees=n_trees)
        return ChurnModel(
            PipelineModel([*feature_stages, truncated_model]), self.features, settings
        )


FitFunction = Callable[[Examples, Boosting, Sequence[str]], ChurnModel]


def predicted(probability: Column) -> Column:
    """Convert a probability to a predicted label, 0 or 1."""
    return (probability > DECISION_THRESHOLD).cast("int")


def repartition_for_training(
    df: DataFrame, n_rows: int, key: Sequence[str] = _ROW_KEY
) -> DataFrame:
    """Repartition and sort ``df`` by its unique ``key``, targeting ``TASK_ROWS`` per partition.

    This makes seeded training reproducible on any cluster, regardless of the input file layout.
    """
    n_partitions = max(1, ceil(n_rows / TASK_ROWS))
    return df.repartition(n_partitions, *key).sortWithinPartitions(*key)


def fit_model(
    examples: Examples,
    settings: Boosting = DEFAULT_BOOSTING,
    features: Sequence[str] = MODEL_FEATURES,
    key: Sequence[str] = _ROW_KEY,
) -> ChurnModel:
    """Fit boosted trees on class-balanced log loss. String features are unordered categories."""
    require_both_classes(examples.sizes, "Training")
    dtypes = dict(examples.rows.dtypes)
    index_cols = {name: f"{name}_code" for name in features if dtypes[name] == "string"}
    indexers = [
        StringIndexer(inputCol=name, outputCol=index_col, handleInvalid="keep")
        for name, index_col in index_cols.items()
    ]
    assembler = VectorAssembler(
        inputCols=[index_cols.get(name, name) for name in features],
        outputCol="features",
    )
    classifier = GBTClassifier(
        labelCol=LABEL,
        weightCol="weight",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    training_df = repartition_for_training(examples.rows, examples.n_rows, key)
    weighted_df = training_df.withColumn(
        "weight", balanced_class_weight(examples.sizes)
    )
    feature_pipeline = Pipeline(stages=[*indexers, assembler]).fit(weighted_df)
    features_df = feature_pipeline.transform(weighted_df).select(
        "features", LABEL, "weight"
    )
    # Checkpoint to truncate the lineage. Otherwise the rows would be sorted and encoded repeatedly
    # before the first tree, and every task in hundreds of passes would deserialise the full plan.
    with scratch_checkpoint(features_df) as checkpointed_df:
        gbt_model = classifier.fit(checkpointed_df)
    return ChurnModel(
        PipelineModel([*feature_pipeline.stages, gbt_model]), tuple(features), settings
    )


def make_cached_fit() -> FitFunction:
    """Return a thread-safe, caching wrapper around :func:`fit_model`.

    A tree does not depend on later trees, so a cached model can serve any lower tree count.
    """
    locks, cache = {}, {}

    def fit(
        examples: Examples, settings: Boosting, features: Sequence[str]
    ) -> ChurnModel:
        key = examples.rows, replace(settings, trees=0), tuple(features)
        with locks.setdefault(key, Lock()):
            if key not in cache or not 0 < settings.trees <= cache[key].settings.trees:
                cache[key] = fit_model(examples, settings, features)
            return cache[key].first_trees(settings.trees)

    return fit


def write_model(
    spark: SparkSession, model: ChurnModel, folder: str, name: str = MODEL
) -> Callable[..., None]:
    """Write the model's files and return a callback that commits it as the current version.

    The callback accepts extra metadata to record with the model as keyword arguments.
    """
    version_log = Versions(spark, folder, name)
    previous_version = version_log.current()
    version_folder = version_log.new_folder()
    model.pipeline.save(str(version_log.location / version_folder))
    metadata = {
        "features": model.features,
        "settings": asdict(model.settings),
        "vintage": model.vintage,
        "validation_auc": model.validation_auc,
        "copy_of": model.name,
    }
    return lambda **extra: version_log.advance(
        previous_version, folders=[version_folder], notes=metadata | extra
    )


def save_model(
    spark: SparkSession, model: ChurnModel, folder: str, name: str = MODEL
) -> None:
    """Publish the model, with its ordered features and its settings, as ``folder/name``."""
    commit = write_model(spark, model, folder, name)
    commit()


def has_model(spark: SparkSession, folder: str, name: str = MODEL) -> bool:
    return Versions(spark, folder, name).exists()


def get_model_version(spark: SparkSession, folder: str, name: str = MODEL) -> int:
    """Return the current version number, or raise ``MissingModelError`` if no model is saved."""
    version_log = Versions(spark, folder, name)
    if not version_log.exists():
        raise MissingModelError(
            f"No model is saved at {version_log.location}; train one first"
        )
    return version_log.current()["number"]


def format_saved_model_name(name: str, log_entry: dict) -> str:
    """Return ``name@version`` for a saved model, or the original model's name for a copy."""
    return log_entry["notes"].get("copy_of") or f"{name}@{log_entry['number']}"


def load_model(
    spark: SparkSession, folder: str, name: str = MODEL, version: int | None = None
) -> ChurnModel:
    """Load the given ``version`` of the model at ``folder/name``, defaulting to the current one."""
    version_log = Versions(spark, folder, name)
    latest_version = get_model_version(spark, folder, name)
    if version is not None and not 1 <= version <= latest_version:
        raise MissingModelError(
            f"The model at {version_log.location} has no version {version}"
        )
    log_entry = version_log.version(version or latest_version)
    try:
        pipeline = PipelineModel.load(
            str(version_log.location / log_entry["folders"][0])
        )
    except (PySparkException, Py4JJavaError) as error:
        raise MissingModelError(
            f"The model at {version_log.location} cannot be read"
        ) from error
    metadata = log_entry["notes"]
    return ChurnModel(
        pipeline,
        tuple(metadata["features"]),
        Boosting(**metadata["settings"]),
        tuple(metadata.get("vintage", ())),
        metadata.get("validation_auc"),
        format_saved_model_name(name, log_entry),
    )


def read_tree_nodes(spark: SparkSession, folder: str, name: str = MODEL) -> DataFrame:
    """Read a saved model's tree nodes, which Spark ML stores as a Parquet table."""
    (model_path,) = Versions(spark, folder, name).folders()
    return spark.read.parquet(f"{model_path}/stages/*GBTClassifier*/data").select(
        "treeID", "nodeData.*"
    )
