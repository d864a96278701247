"""Learned detectors built with Spark ML on flow features.

Features are computed with built-in expressions from the flow fields (never
from ``Label``), so training and scoring run distributed; models are Spark ML
pipelines (tree ensembles, k-means, logistic regression) whose fitting is
itself a distributed job over the feature DataFrame.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions import states

def label_class(label: Column) -> Column:
    """Class of a ground-truth label; NULL labels have no class."""
    return (
        F.when(label.isNull(), F.lit(None))
        .when(label.startswith("flow=from-infected"), F.lit("infected"))
        .when(label.startswith("flow=normal"), F.lit("normal"))
        .otherwise(F.lit("background"))
    )


def _num(c: str) -> Column:
    return F.coalesce(F.log1p(F.greatest(F.col(c).try_cast("double"), F.lit(0.0))), F.lit(-1.0))


def _port(c: str) -> Column:
    # Decimal ports as numbers; hex (ICMP type/code) and empty ports get their own codes.
    return (
        F.when(F.col(c).rlike(r"^\d+$"), F.col(c).try_cast("double"))
        .when(F.col(c).startswith("0x"), F.lit(-1.0))
        .otherwise(F.lit(-2.0))
    )


NUMERIC_FEATURES = [
    "f_dur", "f_pkts", "f_bytes", "f_src_bytes", "f_src_pkts", "f_sport", "f_dport",
    "f_src_home", "f_dst_home", "f_src_mon", "f_dst_mon", "f_failed", "f_has_src_payload",
    "f_has_dst_payload", "f_stos", "f_dtos",
]
CATEGORICAL_FEATURES = ["Proto", "State", "Dir"]


def flow_features(flows: DataFrame, home: str = "10.", monitored: str = "10.32.") -> DataFrame:
    """Numeric and categorical features of each flow (Label is never used)."""
    return flows.withColumns(
        {
            "f_dur": _num("Dur"),
            "f_pkts": _num("TotPkts"),
            "f_bytes": _num("TotBytes"),
            "f_src_bytes": _num("SrcBytes"),
            "f_src_pkts": _num("SrcPkts"),
            "f_sport": _port("Sport"),
            "f_dport": _port("Dport"),
            "f_src_home": F.col("SrcAddr").startswith(home).cast("double"),
            "f_dst_home": F.col("DstAddr").startswith(home).cast("double"),
            "f_src_mon": F.col("SrcAddr").startswith(monitored).cast("double"),
            "f_dst_mon": F.col("DstAddr").startswith(monitored).cast("double"),
            "f_failed": F.coalesce(states.is_failed(F.col("State")).cast("double"), F.lit(0.0)),
            "f_has_src_payload": (F.coalesce(F.length("srcUdata"), F.lit(0)) > 0).cast("double"),
            "f_has_dst_payload": (F.coalesce(F.length("dstUdata"), F.lit(0)) > 0).cast("double"),
            "f_stos": F.coalesce(F.col("sTos").try_cast("double"), F.lit(-1.0)),
            "f_dtos": F.coalesce(F.col("dTos").try_cast("double"), F.lit(-1.0)),
            "Proto": F.coalesce(F.col("Proto"), F.lit("")),
            "State": F.coalesce(F.col("State"), F.lit("")),
            "Dir": F.coalesce(F.col("Dir"), F.lit("")),
        }
    )


def fit_flow_classifier(train: DataFrame, seed: int = 7):
    """Random forest on flow features; ``train`` needs the flow fields and ``label_class``."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES
    ]
    target = StringIndexer(inputCol="label_class", outputCol="target", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    indexed = Pipeline(stages=[*indexers, target]).fit(train)
    # A tree needs a bin for every value of a text feature, and one for values it has not seen.
    values = max(len(stage.labels) for stage in indexed.stages[: len(indexers)])
    forest = RandomForestClassifier(
        labelCol="target", featuresCol="features", numTrees=24, maxDepth=10, maxBins=max(64, values + 1), seed=seed
    )
    return Pipeline(stages=[*indexed.stages, assembler, forest]).fit(train)


def predict_flow_classes(model, flows: DataFrame) -> DataFrame:
    """Adds ``predicted_class`` and ``score`` (probability of the predicted class)."""
    labels = model.stages[len(CATEGORICAL_FEATURES)].labels
    scored = model.transform(flows)
    lookup = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("predicted_class", F.get(lookup, F.col("prediction").cast("int"))).withColumn(
        "score", F.array_max(vector_to_array("probability"))
    )


def macro_f1(predictions: DataFrame, truth_col: str = "label_class", pred_col: str = "predicted_class") -> float:
    """Macro-averaged F1 over the true classes, as one small aggregate."""
    counts = predictions.groupBy(truth_col, pred_col).count().collect()
    classes = sorted({r[truth_col] for r in counts if r[truth_col] is not None})
    f1s = []
    for c in classes:
        tp = sum(r["count"] for r in counts if r[truth_col] == c and r[pred_col] == c)
        fp = sum(r["count"] for r in counts if r[truth_col] != c and r[pred_col] == c)
        fn = sum(r["count"] for r in counts if r[truth_col] == c and r[pred_col] != c)
        f1s.append(0.0 if tp == 0 else 2 * tp / (2 * tp + fp + fn))
    return sum(f1s) / len(f1s) if f1s else 0.0


HOST_FEATURES = ["h_flows", "h_targets", "h_ports", "h_failed_share", "h_smb_share", "h_bytes", "h_pkts"]


def host_profiles(flows: DataFrame, home: str | None = None, rsd: float = 0.02) -> DataFrame:
    """Traffic profile of each source host (optionally only home hosts).

    One partial-then-final aggregation per host; distinct targets and ports
    use HyperLogLog++ sketches, whose fixed-size state keeps a host that sends
    a third of all flows from becoming one huge task.
    """
    if home is not None:
        flows = flows.where(F.col("SrcAddr").startswith(home))
    agg = flows.groupBy(F.col("SrcAddr").alias("ip")).agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.approx_count_distinct("DstAddr", rsd).alias("n_targets"),
        F.approx_count_distinct("Dport", rsd).alias("n_ports"),
        F.avg(F.coalesce(states.is_failed(F.col("State")).cast("double"), F.lit(0.0))).alias("failed_share"),
        F.avg(F.coalesce(F.col("Dport").isin("445", "3389"), F.lit(False)).cast("double")).alias("smb_rdp_share"),
        F.avg(F.log1p(F.coalesce(F.col("TotBytes").try_cast("double"), F.lit(0.0)))).alias("mean_log_bytes"),
        F.avg(F.log1p(F.coalesce(F.col("TotPkts").try_cast("double"), F.lit(0.0)))).alias("mean_log_pkts"),
    )
    features = {
        "h_flows": F.log1p("n_flows"),
        "h_targets": F.log1p("n_targets"),
        "h_ports": F.log1p("n_ports"),
        "h_failed_share": F.col("failed_share"),
        "h_smb_share": F.col("smb_rdp_share"),
        "h_bytes": F.col("mean_log_bytes"),
        "h_pkts": F.col("mean_log_pkts"),
    }
    return agg.withColumns({k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in features.items()})


def with_silent_hosts(profiles: DataFrame, flows: DataFrame, home: str) -> DataFrame:
    """Adds the home hosts that only receive flows, with a profile of zeros."""
    receivers = flows.where(F.col("DstAddr").startswith(home)).select(F.col("DstAddr").alias("ip")).distinct()
    return profiles.unionByName(receivers.join(profiles, "ip", "left_anti"), allowMissingColumns=True).fillna(0)


def cluster_hosts(profiles: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means over standardised host profiles; adds ``cluster`` and ``distance``."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler

    assembled = VectorAssembler(inputCols=HOST_FEATURES, outputCol="raw").transform(profiles)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    centers = model.clusterCenters()
    centers_col = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    out = model.transform(scaled).withColumn("_f", vector_to_array("features"))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("_f", F.get(centers_col, F.col("cluster")), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return out.withColumn("distance", dist).drop("raw", "features", "_f")


def fit_host_scorer(profiles: DataFrame, seed: int = 3):
    """Logistic regression of ``is_infected`` on host profiles."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler

    return Pipeline(
        stages=[
            VectorAssembler(inputCols=HOST_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(labelCol="is_infected_label", featuresCol="features", regParam=0.01),
        ]
    ).fit(profiles)
