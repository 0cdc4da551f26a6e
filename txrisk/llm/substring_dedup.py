"""Removal of repeated word passages by shared anchors.

Documents are joined on winnowed anchors, short word n-grams chosen by hash so that any two
equal passages of the threshold length share one at the same place.  Runs of windows with one
anchor are compared by the hash of their content, and those that differ window by window.  Every
word inside a repeated window of ``length`` words is removed from all places but the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import columns, repeats

SEED_WORDS = 6


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """The words that remain of each document once repeated passages are gone.

    A word (a run without ASCII white space) is removed if it lies in a window of ``length``
    words whose word sequence also starts earlier: in a document with a smaller ``doc_id``, or
    earlier in the same one.  Windows are judged on the input, not on what is left.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    one space.  A null or empty text has no words.  Null ids come before all others; rows with
    one id and different texts are told apart and ordered by a checksum of the text, and exact
    repeats of a whole row get the same result.  Other input columns are ignored.
    """
    docs = repeats.keyed(docs)
    runs = repeats.matched_runs(docs, length, SEED_WORDS, words=True)
    partial = repeats.later_windows(docs, runs.where("not later"), length, words=True)
    later = runs.where("later").select("doc", "place", "windows").union(partial)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in columns.slices(batch):
                texts = part.column("text")
                data, bounds = columns.text_bytes(texts)
                bounds = columns.word_spans(data, bounds)[2]
                gone = repeats.covered(part, bounds, length)
                removed = np.concatenate([[0], np.cumsum(gone)])[bounds]
                kept = []
                for text, start, stop, some in zip(texts, bounds[:-1], bounds[1:], np.diff(removed), strict=True):
                    words = text.as_buffer().to_pybytes().split() if stop > start else []
                    kept.append(b" ".join(compress(words, ~gone[start:stop]) if some else words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"],
                )

    return (
        docs.join(repeats.by_document(later), ["doc", "tag"], "left")
        .select("doc_id", "text", "starts", "windows")
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")
    )


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What ``remove_repeated_passages`` keeps of every document, as counts and a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
