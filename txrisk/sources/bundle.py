"""Model bundles: classifier, feature state, threshold and version, saved as one folder.

Everything is one JSON row written through Spark, so the folder may live on any file system Spark
can write.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from txrisk.operators.boosting import BoostedTrees
from txrisk.operators.features import FeatureSpec

BUNDLE_FORMAT = 2   # the first one kept the model in MLlib's own files


@dataclass
class Bundle:
    """A deployable classifier with everything needed to score new rows identically."""

    model: BoostedTrees
    spec: FeatureSpec
    threshold: float
    model_version: str
    pos_weight: float


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write ``bundle`` under ``path`` (a folder that must not exist yet)."""
    meta = {"model": asdict(bundle.model), "spec": json.loads(bundle.spec.to_json()), "threshold": bundle.threshold,
            "model_version": bundle.model_version, "pos_weight": bundle.pos_weight}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.parquet(f"{path}/meta")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Read a bundle written by :func:`save_bundle`."""
    meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
    if "model" not in meta:
        raise ValueError(f"{path} holds a bundle of an older format; train the model again")
    return Bundle(model=BoostedTrees(**meta["model"]),
                  spec=FeatureSpec(**meta["spec"]), threshold=float(meta["threshold"]),
                  model_version=meta["model_version"], pos_weight=float(meta["pos_weight"]))
