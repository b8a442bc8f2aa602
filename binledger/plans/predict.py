"""Which active bins are likely to be depleted soon.

Training examples come from the ledger itself: at a snapshot ``horizon``
days before the ledger's last transaction, every lot the ledger shows as
active is an example; its label is whether a 'deplete' row follows within
the horizon. Features are the lot's category, purpose and location (one-hot),
whether it is assigned to an event, and its age in days at the snapshot.
A logistic regression is fitted with Spark ML (distributed L-BFGS), then
every currently active lot is scored with its age as of the last
transaction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binledger.plans.ledger import dedupe_ledger, lots_as_of
from binledger.sources.tables import Inventory

HORIZON_DAYS = 90
_CATEGORICAL = ("category_id", "storage_purpose_id", "location_id")


@dataclass(frozen=True)
class DepletionModel:
    model: PipelineModel
    snapshot: str
    end: str
    horizon_days: int


def _features(df: DataFrame, at: F.Column) -> DataFrame:
    age = F.greatest(F.datediff(at, F.col("date_added")), F.lit(0)).cast("double")
    return df.withColumns(
        {
            "has_event": F.col("event_id").isNotNull().cast("double"),
            "age_days": age,
            "log_age": F.log1p(age),
        }
    )


def training_examples(inv: Inventory, horizon_days: int = HORIZON_DAYS) -> tuple[DataFrame, str, str]:
    """Lots active at the snapshot, labelled by depletion within the horizon."""
    ledger = dedupe_ledger(inv.ledger)
    end = ledger.agg(F.max("transaction_datetime").alias("m")).first()["m"]
    if end is None:
        raise ValueError("the ledger is empty; nothing to learn from")
    snapshot = F.lit(end).cast("timestamp_ntz") - F.make_dt_interval(F.lit(horizon_days))
    snap_value = inv.lots.sparkSession.range(1).select(snapshot.alias("s")).first()["s"]
    snap_text, end_text = str(snap_value), str(end)
    state = lots_as_of(ledger, snap_text).where(F.col("status") == "active")
    later = ledger.where(
        (F.col("transaction_type") == "deplete")
        & (F.col("transaction_datetime") > F.lit(snap_text).cast("timestamp_ntz"))
        & (F.col("transaction_datetime") <= F.lit(end_text).cast("timestamp_ntz"))
    ).select(F.col("inventory_lot_id").alias("_dep")).distinct()
    lots = inv.lots.select("inventory_lot_id", "category_id", "storage_purpose_id", "event_id", "date_added")
    ex = (
        state.join(lots, "inventory_lot_id")
        .where(F.col("date_added") <= F.lit(snap_text).cast("timestamp_ntz"))
        .where(F.col("location_id").isNotNull())
        .join(later, F.col("inventory_lot_id") == F.col("_dep"), "left")
        .withColumn("label", F.col("_dep").isNotNull().cast("double"))
        .drop("_dep")
    )
    return _features(ex, F.lit(snap_text).cast("timestamp_ntz")), snap_text, end_text


def _pipeline() -> Pipeline:
    # Vectors are as long as the number of different ids, however large the ids are.
    indexer = StringIndexer(
        inputCols=list(_CATEGORICAL), outputCols=[f"{c}_ix" for c in _CATEGORICAL], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in _CATEGORICAL],
        outputCols=[f"{c}_vec" for c in _CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in _CATEGORICAL] + ["has_event", "log_age"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def fit(examples: DataFrame) -> PipelineModel:
    return _pipeline().fit(examples)


def train(inv: Inventory, horizon_days: int = HORIZON_DAYS) -> DepletionModel:
    examples, snap, end = training_examples(inv, horizon_days)
    return DepletionModel(fit(examples), snap, end, horizon_days)


def score_active(inv: Inventory, model: DepletionModel) -> DataFrame:
    """Every active lot with its estimated chance of depletion within the horizon."""
    active = inv.lots.where(F.col("status") == "active").withColumn(
        "location_id", F.col("current_location_id")
    )
    feats = _features(active, F.lit(model.end).cast("timestamp_ntz"))
    scored = model.model.transform(feats)
    return scored.select(
        "inventory_lot_id",
        "bin_number",
        "category_id",
        "storage_purpose_id",
        "current_location_id",
        F.col("has_event").cast("boolean").alias("has_event"),
        F.col("age_days").cast("long").alias("age_days"),
        vector_to_array("probability")[1].alias("depletion_probability"),
    )


def predict_bin_depletion(inv: Inventory, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    return score_active(inv, train(inv, horizon_days))
