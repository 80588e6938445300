"""Opt-out propensity: which devices are likely to opt out of all prompts.

Each device's latest load gives the label ('Y' = 1, 'N' = 0, anything else unlabelled) and the
features: its segment tokens and opted-out menu tokens, hashed into a sparse vector. A logistic
regression is trained with Spark ML (distributed gradient aggregation) on the labelled devices
outside the held-out test ids, whose last hex digit is 0, 1 or 2, and every device is scored.

Segment signals are sparse (a few thousand tokens, most weak), so the regularisation strength and
its L1/L2 mix are chosen by a train/validation split of the training devices alone, scored by
area under the ROC curve; the held-out ids play no part in training or model choice. The features
are spread over one partition per core before training, since every optimiser iteration is a pass
over them.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.lists import split_id_list
from slotcast.plans.profiles import latest_rows
from slotcast.session import work_dir
from slotcast.sources.catalog import Catalog
from slotcast.sources.scratch import written

# Segment and menu tokens number a few thousand, so collisions in this space stay rare.
HASH_FEATURES = 1 << 15
# Candidate (regParam, elasticNetParam) pairs for model selection.
REGULARISATION_GRID = [(0.003, 0.5), (0.01, 0.5), (0.03, 0.5), (0.1, 0.0), (0.3, 0.0), (1.0, 0.0)]
TEST_DIGITS = ("0", "1", "2")


def is_test_id(stb_id: Column) -> Column:
    """Held-out ids: the second-to-last character (the last hex digit) is 0, 1 or 2."""
    return F.substring(stb_id, -2, 1).isin(*TEST_DIGITS)


def labelled_features(stb_info: DataFrame) -> DataFrame:
    latest = latest_rows(stb_info)
    label = (F.when(F.col("exclude_all_yn") == F.lit("Y"), F.lit(1.0))
             .when(F.col("exclude_all_yn") == F.lit("N"), F.lit(0.0)))
    terms = F.concat(
        F.transform(split_id_list(F.col("seg_ids")), lambda t: F.concat(F.lit("seg:"), t)),
        F.transform(split_id_list(F.col("exclude_menu_ids")), lambda t: F.concat(F.lit("menu:"), t)),
    )
    return latest.select("stb_id", label.alias("label"), terms.alias("terms"))


def opt_out_propensity(stb_info: DataFrame, iterations: int = 50, seed: int = 7) -> DataFrame:
    data = HashingTF(inputCol="terms", outputCol="features", numFeatures=HASH_FEATURES, binary=True).transform(
        written(labelled_features(stb_info), "features"))
    train = data.filter(F.col("label").isNotNull() & ~is_test_id(F.col("stb_id")))
    lr = LogisticRegression(maxIter=iterations)
    grid = [{lr.regParam: reg, lr.elasticNetParam: mix} for reg, mix in REGULARISATION_GRID]
    search = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid, trainRatio=0.8, seed=seed, parallelism=3,
                                  evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"))
    fitted = search.fit(train).bestModel
    # Scoring uses a stored copy of the model: it carries no training summary, and so no reference
    # to the session, into the scoring tasks.
    path = work_dir(stb_info.sparkSession, "opt-out-model")
    fitted.write().save(path)
    scored = LogisticRegressionModel.load(path).transform(data)
    return scored.select("stb_id", vector_to_array("probability")[1].cast("double").alias("p_opt_out"))


def run_opt_out_propensity(spark: SparkSession, source: str) -> DataFrame:
    return opt_out_propensity(Catalog(spark, source)["stb_info"])
