"""The national model jobs on real tables: the laws their outputs must satisfy."""

from pyspark.sql import functions as F
from cellscope.jobs import models as JM


def test_anomaly_model_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    train = JM.train_anomaly_model(spark, folder)
    n, flagged = train.count(), train.filter(F.col("prediction") == -1).count()
    assert abs(flagged - 0.05 * n) <= 1
    assert train.filter((F.col("score") < 0) != (F.col("prediction") == -1)).count() == 0
    recent = JM.recent_anomalies(spark, folder).filter(F.col("anomaly_label") == "異常").count()
    assert JM.recent_anomaly_summary(spark, folder).collect()[0].anomaly_days == recent
    sql_flags = {r.measure_date: r.prediction for r in JM.recent_anomalies_sql(spark, folder).collect()}
    df_flags = {r.measure_date: r.prediction for r in JM.recent_anomalies(spark, folder).collect()}
    assert sql_flags == df_flags
