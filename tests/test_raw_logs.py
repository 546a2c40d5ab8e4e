"""Reading the logs from CSV text files, plain and gzip, gives the rows of the table scans."""

from __future__ import annotations

import csv
import gzip
import os

from couponlens.operators import model
from couponlens.plans import inputs


def test_random_split_option(spark, sf0001):
    samples = inputs.offline(spark, sf0001)
    from couponlens.operators.features import training_samples

    s = training_samples(samples)
    sided = model.random_side(s)
    assert sided.count() == s.count()
    assert set(r[0] for r in sided.select("side").distinct().collect()) == {"train", "valid"}
