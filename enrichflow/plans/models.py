"""Learning from job logs: a failure classifier and unsupervised anomaly scores.

Features are per-job aggregates of the (deduplicated) log lines, computed
with Spark aggregations; the models are Spark ML estimators, so training and
scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.text import message_template
from enrichflow.functions.time import seconds_between
from enrichflow.operators.enrich import stored_side
from enrichflow.plans.logs import distinct_lines
from enrichflow.plans.runs import current_runs
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table

#: Seconds after a job's first log line that the classifier may look at.
EARLY_WINDOW_SECONDS = 300
#: Jobs whose job_id ends in one of these characters are held out of training.
HELD_OUT_SUFFIXES = ("0", "1", "2", "3")
CATEGORICAL = ["cluster_name", "job_name", "main_class"]
SEVERITIES = ["DEBUG", "INFO", "WARN", "ERROR"]


def labelled_jobs(runs: DataFrame) -> DataFrame:
    """Finished jobs with label 1 if their current state is ERROR, 0 if DONE."""
    current = current_runs(runs).where(F.col("state").isin("ERROR", "DONE"))
    return current.select("job_id", *CATEGORICAL,
                          (F.col("state") == "ERROR").cast("double").alias("label"))


def early_log_features(logs: DataFrame, jobs: DataFrame,
                       window_seconds: int = EARLY_WINDOW_SECONDS) -> DataFrame:
    """Per job in ``jobs``: counts over its distinct log lines within ``window_seconds``
    of its first line (by severity, stack traces, failure words, distinct classes)."""
    message = F.coalesce(F.col("message"), F.lit(""))
    # Messages are reduced to two flags before any row is shuffled.
    lines = (logs.where(F.col("job_id").isNotNull())
             .join(stored_side(jobs.select("job_id")), "job_id", "left_semi")
             .select("insert_id", "job_id", "ts", "severity", "logger",
                     message.contains("\n\tat ").alias("trace"),
                     F.lower(message).rlike("exception|error|fail|timeout|lost|killed").alias("fail_word")))
    first = lines.groupBy("job_id").agg(F.min("ts").alias("first_ts"))
    early = (lines.join(stored_side(first), "job_id")
             .where(seconds_between("ts", "first_ts") <= window_seconds))
    early = distinct_lines(early, ["job_id", "ts", "severity", "logger", "trace", "fail_word", "first_ts"])
    return early.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("double").alias("early_lines"),
        *[F.count_if(F.col("severity") == s).cast("double").alias(f"early_{s.lower()}")
          for s in SEVERITIES],
        F.count_if("trace").cast("double").alias("early_traces"),
        F.count_if("fail_word").cast("double").alias("early_fail_words"),
        F.count_distinct("logger").cast("double").alias("early_loggers"),
        F.max(seconds_between("ts", "first_ts")).alias("early_span"))


def classifier_table(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Labelled jobs with their early-log features (zeros for jobs without lines)."""
    jobs = labelled_jobs(runs)
    feats = early_log_features(logs, jobs)
    joined = jobs.join(feats, "job_id", "left")
    numeric = [c for c in feats.columns if c != "job_id"]
    joined = joined.fillna(0.0, subset=numeric).fillna("(none)", subset=CATEGORICAL)
    warn_err = F.col("early_warn") + F.col("early_error")
    return (joined.withColumn("early_warn_error", warn_err)
            .withColumn("early_bad_share", warn_err / F.greatest(F.col("early_lines"), F.lit(1.0))))


def failure_pipeline(numeric: list[str], hashed_features: int = 256) -> Pipeline:
    """Hashed cluster/label/class indicators plus scaled counts into a logistic regression.

    Hashing needs no fitting pass and maps labels never seen in training to
    valid features.
    """
    hasher = FeatureHasher(inputCols=CATEGORICAL, outputCol="categories",
                           numFeatures=hashed_features)
    assembler = VectorAssembler(inputCols=numeric + ["categories"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100,
                               regParam=0.01)
    return Pipeline(stages=[hasher, assembler, scaler, model])


def is_held_out(job_id: F.Column) -> F.Column:
    return F.substring(job_id, -1, 1).isin(*HELD_OUT_SUFFIXES)


def train_and_score(table: DataFrame, model_path: str) -> DataFrame:
    """Fit on jobs that are not held out, save the fitted model, score every job.

    The feature table is checkpointed to the shared checkpoint folder first, so
    the pipeline's several passes read it back instead of recomputing the log
    aggregations, and a lost executor does not send them back to the logs.
    """
    table = table.checkpoint(eager=True)
    numeric = [c for c, t in table.dtypes if t == "double" and c != "label"]
    train = table.where(~is_held_out(F.col("job_id")))
    fitted = failure_pipeline(numeric).fit(train)
    fitted.write().overwrite().save(model_path)
    # Score with the saved model: it carries no training summary, which holds the session
    # and cannot be shipped to the executors.
    scored = PipelineModel.load(model_path).transform(table)
    return scored.select("job_id", vector_to_array("probability")[1].alias("p_error"))


def run_failure_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Probability that each finished job ends in ERROR, from its first five minutes of logs."""
    runs = read_table(spark, data_dir, "job_runs")
    logs = read_table(spark, data_dir, "job_logs")
    table = classifier_table(runs, logs)
    return train_and_score(table, model_path or f"{work_dir(spark, 'run_failure_classifier')}/model")


def log_profile(logs: DataFrame) -> DataFrame:
    """Per job: volume, severity mix, classes, message templates and delivery delay of its
    distinct log lines."""
    # Of each message only a hash of its template is shuffled.
    template = F.when(F.col("message").isNotNull(), F.xxhash64(message_template("message")))
    lines = distinct_lines(logs.where(F.col("job_id").isNotNull()).withColumn("template", template),
                           ["job_id", "cluster_name", "ts", "received_at", "severity", "logger",
                            "template"])
    span_hours = F.greatest(seconds_between(F.max("ts"), F.min("ts")) / 3600.0, F.lit(1.0 / 60))
    profile = lines.groupBy("job_id").agg(
        F.max("cluster_name").alias("cluster_name"),
        F.count(F.lit(1)).alias("lines"),
        (F.count_if(F.col("severity") == "ERROR") / F.count(F.lit(1))).alias("error_share"),
        (F.count_if(F.col("severity") == "WARN") / F.count(F.lit(1))).alias("warn_share"),
        (F.count_if(F.col("severity").isNull()) / F.count(F.lit(1))).alias("no_severity_share"),
        F.count_distinct("logger").alias("loggers"),
        F.count_distinct("template").alias("templates"),
        (F.count(F.lit(1)) / span_hours).alias("lines_per_hour"),
        F.avg(seconds_between("received_at", "ts")).alias("mean_lag_seconds"))
    return profile


#: Per-job features compared across jobs: volume, rate, variety of classes and message
#: templates, and the share of warning and error lines.
ANOMALY_FEATURES = ["lines", "lines_per_hour", "loggers", "templates", "error_share",
                    "warn_share"]
#: Features whose unusual side is only "higher than typical" (fewer problems is not unusual).
ONE_SIDED = ("error_share", "warn_share")


def anomaly_scores(profile: DataFrame, features: list[str] = ANOMALY_FEATURES) -> DataFrame:
    """Robust z-scores of each feature (median and median absolute deviation over all
    jobs, on a log scale) and their root mean square as the score.

    Delivery delay and missing severities describe the logging service rather
    than the job, so they are profiled but not scored.  The medians and
    deviations are one-row global aggregates (mergeable quantile summaries),
    read back as constants for the scoring pass.
    """
    logged = profile.select("job_id", "cluster_name",
                            *[F.log1p(F.col(c).cast("double")).alias(c) for c in features])
    medians = logged.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in features]).first()
    dev = logged.select(*[F.abs(F.col(c) - F.lit(medians[c])).alias(c) for c in features])
    mads = dev.agg(*[F.percentile_approx(c, 0.5).alias(c) for c in features]).first()
    zs = []
    for c in features:
        z = (F.col(c) - F.lit(medians[c])) / F.lit(max((mads[c] or 0.0) * 1.4826, 1e-3))
        zs.append(F.greatest(z, F.lit(0.0)) if c in ONE_SIDED else z)
    score = F.sqrt(sum((z * z for z in zs), F.lit(0.0)) / len(features))
    return logged.select("job_id", "cluster_name", score.alias("anomaly_score"))


def log_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsupervised per-job anomaly score of the log stream (higher is more unusual),
    with the profile it was computed from."""
    # One row per job, stored once: the medians, deviations and scores all read it.
    profile = log_profile(read_table(spark, data_dir, "job_logs")).checkpoint(eager=True)
    scores = anomaly_scores(profile)
    return profile.join(scores.drop("cluster_name"), "job_id").orderBy(F.desc("anomaly_score"))
