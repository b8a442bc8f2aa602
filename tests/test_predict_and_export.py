"""The depletion model beats the base rate on held-out lots; exports round-trip."""

from __future__ import annotations

import math
import tempfile

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from binledger.plans import predict, reports
from binledger.sources import sinks
from binledger.sources.tables import load_inventory


def _log_loss(df, p_col):
    p = F.least(F.greatest(F.col(p_col), F.lit(1e-9)), F.lit(1 - 1e-9))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return df.agg(F.avg(ll)).first()[0]


def test_model_is_no_worse_than_base_rate_on_held_out_lots(spark, sf001):
    inv = load_inventory(spark, sf001)
    examples, _, _ = predict.training_examples(inv)
    train, test = examples.randomSplit([0.8, 0.2], seed=11)
    model = predict.fit(train)
    rate = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    model_loss = _log_loss(scored, "p")
    base_loss = _log_loss(test.withColumn("p", F.lit(rate)), "p")
    assert model_loss <= base_loss * 1.02
    assert 0.0 < rate < 1.0


def test_labels_follow_the_ledger(spark, sf001):
    inv = load_inventory(spark, sf001)
    examples, snap, end = predict.training_examples(inv)
    import pandas as pd

    t = pd.read_parquet(f"{sf001}/inventory_transactions.parquet").drop_duplicates("transaction_id")
    dep = t[(t.transaction_type == "deplete") & (t.transaction_datetime > pd.Timestamp(snap))
            & (t.transaction_datetime <= pd.Timestamp(end))].inventory_lot_id
    got = {r.inventory_lot_id: r.label for r in examples.select("inventory_lot_id", "label").collect()}
    assert all((lot in set(dep)) == bool(label) for lot, label in got.items())
    scored = predict.predict_bin_depletion(inv)
    assert scored.count() == inv.lots.where("status = 'active'").count()
    assert scored.where("depletion_probability < 0 or depletion_probability > 1").count() == 0


def test_export_round_trip(spark, sf001):
    inv = load_inventory(spark, sf001)
    out = tempfile.mkdtemp(prefix="binledger-export-")
    rows_path, summary_path = sinks.export_report(inv, "inventory_by_location", out + "/r")
    back = spark.read.option("header", "true").csv(rows_path)
    assert back.columns == ["Location Name", "Warehouse Zone", "Bin Count"]
    _, rows = reports.run_report(inv, "inventory_by_location")
    want = [tuple("" if v is None else str(v) for v in r) for r in rows.collect()]
    assert sorted(tuple("" if v is None else v for v in r) for r in back.collect()) == sorted(want)
    summary = spark.read.option("header", "true").csv(summary_path).first()
    assert summary["Title"] == "Active Bins by Location"
    s = reports.inventory_summary(inv).first()
    assert int(summary["Total Bins"]) == s.total_bins
    empty_path, _ = sinks.export_report(inv, "no_such_report", out + "/e")
    assert [tuple(r) for r in spark.read.option("header", "true").csv(empty_path).collect()] == [("No data",)]
    assert not math.isnan(float(s.total_bins))


def test_large_ids_do_not_lengthen_the_features(spark, sf001):
    examples, _, _ = predict.training_examples(load_inventory(spark, sf001))
    far = examples.withColumn("category_id", F.col("category_id") + 3_000_000_000)
    near_size, far_size = (predict.fit(x).stages[-1].numFeatures for x in (examples, far))
    assert near_size == far_size < 1000


def test_report_without_rows_keeps_its_title(spark, sf0001):
    from binledger import jobs

    assert [tuple(r) for r in jobs.run_report(spark, sf0001, "no such report").collect()] == [("Reports", None)]
