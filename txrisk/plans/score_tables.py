"""The newest-score table kept beside an append-only score history.

Appending scores rewrites only the date partitions they touch: the newest row per key among
the stored newest rows of those dates and the new rows.  Older segments are read without those
dates from the next manifest version on, so history and newest table change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import sinks, views
from txrisk.schemas import MODEL_SCORES
from txrisk.sources.warehouse import Warehouse

SCORE_COLUMNS = [f.name for f in MODEL_SCORES.fields]


def latest_after_append(wh: Warehouse, new_rows: DataFrame) -> dict[str, list[dict]]:
    """Table update for ``latest_scores`` after ``new_rows`` join the history (not published)."""
    dates = sorted(str(r[0]) for r in new_rows.select("transaction_date").distinct().collect())
    if not dates:   # one row per touched date at most
        return {}
    old = wh.read("latest_scores").where(F.col("transaction_date").cast("string").isin(dates))
    merged = views.newest_scores(old.unionByName(new_rows.select(*SCORE_COLUMNS)))
    seg = wh.stage("latest_scores", merged)
    segs = wh.segments("latest_scores")
    for s in segs:
        s["drop_dates"] = sorted(set(s.get("drop_dates", [])) | set(dates))
    return {"latest_scores": segs + seg}


def append_score_rows(wh: Warehouse, rows: DataFrame, meta: dict | None = None, check: bool = False) -> list[dict]:
    """Stage ``rows`` into the history and publish them with the updated newest table.

    With ``check``, a score outside [0, 1] anywhere rejects all rows.  The check reads the staged
    file, so a model behind ``rows`` runs once.
    """
    seg = wh.stage("model_scores", rows)
    if check and not sinks.scores_valid(wh.read_segment("model_scores", seg[0])).first()["ok"]:
        seg = wh.stage("model_scores", wh.spark.createDataFrame([], MODEL_SCORES))
    staged = wh.read_segment("model_scores", seg[0])
    wh.publish(tables=latest_after_append(wh, staged), appends={"model_scores": seg}, meta=meta)
    return seg
