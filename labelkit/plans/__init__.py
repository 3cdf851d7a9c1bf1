"""Jobs: functions of ``(spark, data_dir)`` that read the workflow's tables
from ``data_dir`` and return the result DataFrame, plus ``run_*`` variants
that also write their outputs. ``data_dir`` holds one Parquet table per name
(manifest, holdout, images, features, scores, training_runs, head_weights)."""
