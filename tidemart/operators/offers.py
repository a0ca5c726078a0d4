"""Whom to make an offer: the odds that a visit reaches payment, judged by its first three pages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.journeys import with_visits
from tidemart.session import shared_dir

LEARN_UNTIL = datetime(2024, 3, 9, tzinfo=timezone.utc)
JUDGED = 3  # pages that a visit is judged by
FEATURES = 4096
PENALTY = 5.0


def opening_pages(pages: DataFrame) -> DataFrame:
    """Visits of at least three pages that did not pay on those: what the three say, and ``paid``, whether a later page is a payment.

    The repaired new flag is left out, as it depends on other visits of the device.
    """
    rows = with_visits(pages)
    order = Window.partitionBy("visit_seq").orderBy("ts", "seq")
    first = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= JUDGED)

    def nth(column: str, n: int):
        return F.max(F.when(F.col("n") == n, F.col(column)))

    said = first.groupBy("visit_seq").agg(
        F.count("*").alias("pages"), F.min("ts").alias("started"), F.count(F.when(F.col("page_id") == "payment", 1)).alias("payments"),
        *[nth("page_id", n).alias(f"page{n}") for n in range(1, JUDGED + 1)], nth("ch", 1).alias("ch"))
    paid = rows.where(F.col("page_id") == "payment").select("visit_seq").distinct().withColumn("paid", F.lit(1.0))
    return (said.where((F.col("pages") == JUDGED) & (F.col("payments") == 0)).drop("pages", "payments")
            .join(paid, "visit_seq", "left").fillna({"paid": 0.0}))


def payment_odds(pages: DataFrame, learn_until: datetime = LEARN_UNTIL) -> DataFrame:
    """``visit_seq`` and ``odds`` of every visit that starts at ``learn_until`` or later, learned from all earlier ones.

    A logistic regression over the three pages, their order and the channel.  Its penalty weighs as much as a few visits, so
    that rare openings say little until more of them are seen.  If all earlier visits ended
    alike, the odds are their share with one visit of either kind added; without earlier visits they are null.
    """
    visits = opening_pages(pages)
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("page1", "page2", "page3", "ch")]
    visits = visits.select("visit_seq", "started", "paid", *texts).withColumn("way", F.concat_ws(">", "page1", "page2", "page3"))
    shared_dir(pages.sparkSession)
    hasher = FeatureHasher(inputCols=["page1", "page2", "page3", "way", "ch"], outputCol="features", numFeatures=FEATURES)
    hashed = hasher.transform(visits).checkpoint()
    border = int(learn_until.timestamp() * 1000)
    past, new = hashed.where(F.col("started") < border), hashed.where(F.col("started") >= border)
    n, paid = past.agg(F.count("*"), F.sum("paid")).first()
    if not n or paid in (0, n):
        return new.select("visit_seq", F.lit((paid + 1) / (n + 2) if n else None).cast("double").alias("odds"))
    model = LogisticRegression(labelCol="paid", regParam=PENALTY / n, standardization=False).fit(past)
    return model.transform(new).select("visit_seq", vector_to_array("probability")[1].alias("odds"))
