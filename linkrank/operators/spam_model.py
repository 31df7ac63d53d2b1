"""Link-pattern features and a spam classifier trained with Spark ML.

Link farms are dense groups of pages linking to one another, so the features
describe how reciprocal a page's links are, how concentrated its out-links
are, and how it ranks.  All features are joins and aggregations over the
parsed lines; training and scoring use ``pyspark.ml`` (distributed
logistic regression over a standardised feature vector).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_out_links", "log_out_pages", "log_in_links", "log_in_pages", "recip_out", "recip_in",
    "repeat_share", "hub_share", "self_share", "log_rank", "lines",
]


def link_features(links: DataFrame, ranks: DataFrame, hubs: tuple[int, ...] = tuple(range(1, 21))) -> DataFrame:
    """One row per source page with numeric link features."""
    entries = links.select("src", F.explode("dsts").alias("dst"))
    pairs = entries.where(F.col("src") != F.col("dst")).distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("r"))
    marked = pairs.join(back, ["src", "dst"], "left")
    recip_out = marked.groupBy("src").agg(
        F.avg(F.coalesce("r", F.lit(0))).alias("recip_out"), F.count(F.lit(1)).alias("out_pages")
    )
    recip_in = marked.groupBy(F.col("dst").alias("src")).agg(
        F.avg(F.coalesce("r", F.lit(0))).alias("recip_in"), F.count(F.lit(1)).alias("in_pages")
    )
    out = entries.groupBy("src").agg(
        F.count(F.lit(1)).alias("out_links"),
        F.avg(F.col("dst").isin(list(hubs)).cast("double")).alias("hub_share"),
        F.avg((F.col("dst") == F.col("src")).cast("double")).alias("self_share"),
        F.countDistinct("dst").alias("distinct_dst"),
    )
    inn = entries.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("in_links"))
    lines = links.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("lines"))
    base = (
        lines.join(out, "src", "left")
        .join(inn, "src", "left")
        .join(recip_out, "src", "left")
        .join(recip_in, "src", "left")
        .join(ranks.select(F.col("id").alias("src"), "rank"), "src", "left")
    )
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    return base.select(
        F.col("src").alias("id"),
        F.log1p(z("out_links")).alias("log_out_links"),
        F.log1p(z("out_pages")).alias("log_out_pages"),
        F.log1p(z("in_links")).alias("log_in_links"),
        F.log1p(z("in_pages")).alias("log_in_pages"),
        z("recip_out").alias("recip_out"),
        z("recip_in").alias("recip_in"),
        F.when(z("out_links") > 0, 1.0 - z("distinct_dst") / z("out_links")).otherwise(0.0).alias("repeat_share"),
        z("hub_share").alias("hub_share"),
        z("self_share").alias("self_share"),
        F.log(F.greatest(z("rank"), F.lit(1e-12))).alias("log_rank"),
        "lines",
    )


def train_and_score(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` (``id, label``) and return ``id, spam_score`` for all rows."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01)
    training = features.join(labels, "id")
    fitted = Pipeline(stages=[assembler, scaler, model]).fit(training)
    scored = fitted.transform(features)
    return scored.select("id", vector_to_array("probability")[1].alias("spam_score"))
