"""The batch run: the five core jobs in a fixed order, stopping at the first failure.

Order: coupon usage counts, merchant consumption, coupon time distribution,
top merchants by positive share, then the redemption model (validation AUC,
refit and predictions). A job starts only after the previous one succeeded;
an exception ends the batch. Every output replaces the previous run's, so a
rerun after a stop leaves the same outputs as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from couponlens.plans import model_jobs, offline_jobs, online_jobs
from couponlens.sources.workspace import new_output_dir

BATCH_SCHEMA = StructType(
    [StructField("job", StringType(), False), StructField("output", StringType(), False), StructField("rows", LongType(), False)]
)


def _count_report(spark: SparkSession, path: str) -> int:
    return spark.read.text(path).count()


def lab_batch_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the five jobs in order and list each output with its rows.

    Outputs go to ``out_dir``, replacing what an earlier run wrote there, so
    rerunning with the same ``out_dir`` after a stop leaves the outputs of one
    clean run; without ``out_dir`` a new folder is used.
    """
    out = out_dir or new_output_dir(spark, "lab_batch_run")
    rows: list[tuple[str, str, int]] = []

    usage_dir = f"{out}/coupon_usage_counts"
    online_jobs.coupon_usage_counts(spark, data_dir, out_dir=usage_dir)
    rows.append(("coupon_usage_counts", "coupon_usage_report", _count_report(spark, f"{usage_dir}/coupon_usage_report")))
    rows.append(("coupon_usage_counts", "coupon_usage_top10_report",
                 _count_report(spark, f"{usage_dir}/coupon_usage_top10_report")))

    cons_dir = f"{out}/merchant_consumption"
    online_jobs.merchant_consumption(spark, data_dir, out_dir=cons_dir)
    rows.append(("merchant_consumption", "online_consumption_table", spark.table(online_jobs.CONSUMPTION_TABLE).count()))
    rows.append(("merchant_consumption", "online_consumption_csv",
                 spark.read.option("header", True).csv(f"{cons_dir}/online_consumption_csv").count()))
    rows.append(("merchant_consumption", "online_consumption_head10_report",
                 _count_report(spark, f"{cons_dir}/online_consumption_head10_report")))

    time_dir = f"{out}/coupon_time_distribution"
    offline_jobs.coupon_time_distribution(spark, data_dir, out_dir=time_dir)
    rows.append(("coupon_time_distribution", "coupon_time_report", _count_report(spark, f"{time_dir}/coupon_time_report")))

    ratio_dir = f"{out}/merchant_positive_ratio_top10"
    online_jobs.merchant_positive_ratio_top10(spark, data_dir, out_dir=ratio_dir, refresh=False)
    rows.append(("merchant_positive_ratio_top10", "merchant_ratio_report",
                 _count_report(spark, f"{ratio_dir}/merchant_ratio_report")))

    pred_dir = f"{out}/redemption_predictions"
    model_jobs.validate_and_predict(spark, data_dir, pred_dir)
    rows.append(("redemption_predictions", "predictions_csv",
                 spark.read.option("header", True).csv(f"{pred_dir}/predictions_csv").count()))
    return spark.createDataFrame(rows, BATCH_SCHEMA)
