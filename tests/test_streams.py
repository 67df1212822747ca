"""Streaming jobs: stream equals batch, restarts neither lose nor repeat rows."""

import json
import os
import shutil
import tempfile

import pytest
from carelane.plans.messages import clean_encounters
from carelane.schema import CLEANED_COLUMNS
from carelane.streaming import publish, totals


def test_live_totals_incremental(spark, sf_small):
    scratch = tempfile.mkdtemp(prefix="totals-test-")
    src, target, ckpt = (os.path.join(scratch, n) for n in ("src", "totals", "ckpt"))
    scored = spark.read.parquet(f"{sf_small}/scored_encounters.parquet")
    a, b = scored.randomSplit([1.0, 1.0], seed=1)
    for part, seen in ((a, a), (b, scored)):
        part.write.mode("append").parquet(src)
        totals.run_totals_stream(spark.readStream.schema(scored.schema).parquet(src), target, ckpt)
        assert tuple(totals.current_totals(spark, target).first()) == tuple(totals.totals(seen).first())
