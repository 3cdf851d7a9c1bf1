"""What the comparisons of runs promise beyond their SQL."""

from pyspark.sql import functions as F

from labelkit.plans import run_jobs, score_jobs


def test_criteria_do_not_influence_each_other(spark, sf0001):
    every = run_jobs.rank_epochs_by_criterion(spark, sf0001).collect()
    some = {k: v for k, v in run_jobs.CRITERIA.items() if k != "squared_error"} | {"miss": lambda y, s: F.abs(y - s)}
    fewer = run_jobs.rank_epochs_by_criterion(spark, sf0001, some).collect()
    kept = lambda rows: {tuple(r) for r in rows if r["criterion"] in ("cross_entropy", "focal")}
    assert kept(every) == kept(fewer) and {r["criterion"] for r in fewer} == set(some)


def test_test_report_takes_a_criterion(spark, sf0001):
    cells = {(r["run_id"], r["label"]): r["loss"] for r in score_jobs.evaluate_test_set(spark, sf0001, lambda y, s: F.abs(y - s)).collect()}
    want = score_jobs.test_cells(spark, sf0001).groupBy("run_id", "label").agg(F.avg(F.abs(F.col("y") - F.col("score")))).collect()
    assert want and all(abs(cells[r[0], r[1]] - r[2]) < 1e-12 for r in want)


def test_written_ensemble_scores_give_the_report(spark, sf0001, tmp_path):
    key = lambda r: r["label"]
    report = run_jobs.run_ensemble_test_report(spark, sf0001, str(tmp_path)).collect()
    assert sorted(report, key=key) == sorted(run_jobs.ensemble_test_report(spark, sf0001).collect(), key=key)
    scores = spark.read.parquet(str(tmp_path / "scores"))
    assert scores.groupBy("label").count().agg(F.sum("count")).first()[0] == sum(r["images"] for r in report)


def test_pairs_without_two_of_a_class_have_no_error(spark):
    rows = [("a", 1.0, 0.9, 0.2), ("a", 0.0, 0.1, 0.2), ("a", 0.0, 0.95, 0.1), ("b", 1.0, 0.5, 0.5)]
    pairs = spark.createDataFrame(rows, "label string, y double, score double, baseline_score double")
    got = {r["label"]: tuple(r)[1:] for r in run_jobs.paired_auc(pairs, ["label"]).collect()}
    assert got == {"a": (1, 2, 0.5, 0.75, None), "b": (1, 0, None, None, None)}
