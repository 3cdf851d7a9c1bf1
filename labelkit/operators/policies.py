"""Label policies: how unmentioned (NULL) and uncertain (-1) findings become
training targets.

A policy maps each raw label to a target: NULL to an *implicit* value, -1 to an
*uncertain* value, anything else unchanged. Runs may override both values for
single labels. Policies are applied as one projection (wide tables) or as an
equi-join on ``run_id`` against a small per-run fill table (logged scores).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelkit.vocab import DEFAULT_IMPLICIT, DEFAULT_UNCERTAIN, LABELS, MANIFEST_META


def policy_target(raw: Column, implicit: Column, uncertain: Column) -> Column:
    """NULL -> implicit, -1 -> uncertain, any other value (NaN included) kept."""
    return F.when(raw.isNull(), implicit).when(raw == -1.0, uncertain).otherwise(raw)


def fill_implicit(df: DataFrame, value: float = DEFAULT_IMPLICIT, labels: Sequence[str] = LABELS) -> DataFrame:
    """I-policy: unmentioned labels become ``value``. Only label columns are
    touched, and they are cast to DOUBLE first so a fill such as 0.33 is kept."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(value))) for c in labels})


def map_uncertain(df: DataFrame, value: float = DEFAULT_UNCERTAIN, labels: Sequence[str] = LABELS) -> DataFrame:
    """U-policy: uncertain labels (-1) become ``value``."""
    return df.withColumns(
        {c: F.when(F.col(c) == -1.0, F.lit(float(value))).otherwise(F.col(c).cast("double")) for c in labels}
    )


def apply_policy(
    df: DataFrame,
    implicit: float = DEFAULT_IMPLICIT,
    uncertain: float = DEFAULT_UNCERTAIN,
    per_label: Mapping[str, tuple[float, float]] | None = None,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Both policies in one projection, with optional per-label
    ``{label: (implicit, uncertain)}`` exceptions."""
    per_label = dict(per_label or {})
    cols = {}
    for c in labels:
        imp, unc = per_label.get(c, (implicit, uncertain))
        cols[c] = policy_target(F.col(c).cast("double"), F.lit(imp).cast("double"), F.lit(unc).cast("double"))
    return df.withColumns(cols)


def label_vector(labels: Sequence[str] = LABELS, dtype: str = "double") -> Column:
    """Pack label columns into one array in vocabulary order."""
    return F.array(*[F.col(c).cast(dtype) for c in labels])


def run_fills(runs: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Per run, the effective implicit and uncertain fill of every label as two
    arrays in vocabulary order.

    An entry of ``label_overrides`` naming a label replaces both fills for it;
    the last matching entry wins. The result has one small row per run."""
    imp, unc = [], []
    for name in labels:
        entry = F.try_element_at(F.filter("label_overrides", lambda o: o["label"] == F.lit(name)), F.lit(-1))
        imp.append(F.when(entry.isNotNull(), entry["implicit_fill"]).otherwise(F.col("implicit_fill")))
        unc.append(F.when(entry.isNotNull(), entry["uncertain_fill"]).otherwise(F.col("uncertain_fill")))
    return runs.select("run_id", F.array(*imp).alias("fill_implicit"), F.array(*unc).alias("fill_uncertain"))


def run_label_fills(runs: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """``run_fills`` in long form: one row per run and label."""
    fills = run_fills(runs, labels)
    names = F.array(*[F.lit(n) for n in labels])
    return fills.select(
        "run_id",
        F.inline(F.arrays_zip(names.alias("label"), F.col("fill_implicit"), F.col("fill_uncertain"))),
    )


def targets_from_fills(raw: Column, imp: Column, unc: Column, n: int = len(LABELS)) -> Column:
    """Apply per-label fill arrays to a raw label array, element by element."""
    return F.array(
        *[
            policy_target(F.try_element_at(raw, F.lit(j + 1)), F.element_at(imp, j + 1), F.element_at(unc, j + 1))
            for j in range(n)
        ]
    )


def consistent_rows(manifest: DataFrame, key: str = "path") -> DataFrame:
    """Distinct manifest rows whose ``key`` has no differing copy.

    Exact repeats collapse to one row; a path listed with two different rows has
    no trustworthy labels and is dropped. One shuffle on the key serves both the
    de-duplication and the per-key count."""
    distinct = manifest.repartition(key).dropDuplicates()
    variants = F.count(F.lit(1)).over(Window.partitionBy(key))
    return distinct.withColumn("_variants", variants).where("_variants = 1").drop("_variants")


def manifest_columns(labels: Sequence[str] = LABELS) -> list[str]:
    return [*MANIFEST_META, *labels]
