"""Feed dates at fixed places are read like those that have to be split."""

import datetime as dt
import re

from folio.functions.dates import parse_feed_date
from folio.plans.clean import clean_columns
from folio.schemas import REVIEWS


def test_usual_and_other_forms_give_the_same_times(spark):
    # made-up dates for the test
    texts = {
        "Tue Feb 11 18:04:33 -0800 2020": dt.datetime(2020, 2, 11, 18, 4, 33),
        " tue  FEB 11 18:4:33 PST 2020": dt.datetime(2020, 2, 11, 18, 4, 33),
        "Sun Feb 30 18:04:33 -0800 2020": None,
        "Tue Feb 11 24:04:33 -0800 2020": None,
        "Tue Feb 11 18:04:60 -0800 2020": None,
        "Tue Feb 11 18:04:33 -0800 0000": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_feed_date("t").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts


def test_code_that_cleans_reviews_is_short_enough_to_be_compiled(spark, capsys, tmp_path):
    spark.createDataFrame([], REVIEWS.raw).write.parquet(str(tmp_path / "reviews"))
    clean_columns(spark.read.parquet(str(tmp_path / "reviews")), REVIEWS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000  # bytes; the JVM interprets longer methods
