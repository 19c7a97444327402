"""Doubles as plain decimal text."""

import random

import numpy as np
from pyspark.sql import functions as F

from nearmark.functions.text import plain_decimal_text

PLAIN = {37.5: "37.5", 127.0: "127.0", -0.25: "-0.25", 0.0: "0.0", 1e-7: "0.0000001", 1e23: "1" + "0" * 23 + ".0", 0.1 + 0.2: "0.30000000000000004", 123456.789: "123456.789", 2e-3: "0.002", -180.0: "-180.0"}


def test_shortest_plain_text_without_python_workers(spark):
    rnd = random.Random(1)
    coordinates = [rnd.uniform(-180, 180) for _ in range(3000)] + [round(rnd.uniform(-180, 180), rnd.randint(0, 12)) for _ in range(3000)]
    values = spark.createDataFrame([(x,) for x in [*PLAIN, *coordinates]], "x double")
    got = values.select("x", plain_decimal_text("x").alias("text"))
    assert "Python" not in got._jdf.queryExecution().toString().replace("LogicalRDD", "").replace("applySchemaToPythonRDD", "")
    for x, text in got.collect():
        assert text == PLAIN.get(x, np.format_float_positional(x, unique=True, trim="0"))
    odd = spark.range(1).select(*(plain_decimal_text(F.lit(x).cast("double")) for x in (None, float("nan"), float("inf"))))
    assert tuple(odd.first()) == (None, None, None)
