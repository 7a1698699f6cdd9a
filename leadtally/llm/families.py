"""Approximate deduplication, so that a cluster of near duplicates counts as one text during model fitting.

This is a fast estimate from MinHash LSH bands, and candidate pairs are not verified. It only selects training data and
never removes texts from the corpus; for that, see :mod:`leadtally.llm.near_duplicates`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtally.llm.batches import arrow_batch_limit
from leadtally.llm.frames import stage_keys
from leadtally.llm.shingles import minhash_sketch
from leadtally.operators.joins import lookup
from leadtally.operators.summaries import summarize
from leadtally.scratch import stage

# Two texts share a band with probability 99.7% at a Jaccard similarity of 0.85, and about 1.3% at 0.20.
SHINGLE_WORDS = 3
BANDS = 8
BAND_WIDTH = 4


def compute_lsh_bands(texts: DataFrame) -> DataFrame:
    """Return one row per LSH ``band`` of each full ``text``, keyed by the text's hash in ``content``.

    Texts without words produce no rows.
    """
    signature = F.col("sketch.signature")
    bands = F.array(
        *(
            F.xxhash64(F.slice(signature, 1 + BAND_WIDTH * band, BAND_WIDTH))
            for band in range(BANDS)
        )
    )
    sketches = texts.select(
        F.xxhash64("text"), minhash_sketch("text", SHINGLE_WORDS, BANDS * BAND_WIDTH)
    )
    with_bands = sketches.toDF("content", "sketch").select(
        "content", F.when(F.size(signature) > 0, bands).alias("bands")
    )
    with arrow_batch_limit(texts.sparkSession):
        return stage(with_bands).select("content", F.explode("bands").alias("band"))


def find_lsh_duplicates(bands: DataFrame) -> DataFrame:
    """Return each ``content`` hash that shares a band with a smaller hash, with the smallest such hash as ``first``."""
    shared_bands = summarize(
        bands, ["band"], first=F.min("content"), last=F.max("content")
    ).filter("first != last")
    duplicates = lookup(bands, shared_bands, ["band"], "inner").filter(
        "content != first"
    )
    return stage_keys(summarize(duplicates, ["content"], first=F.min("first")))
