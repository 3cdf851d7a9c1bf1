"""labelkit: Spark DataFrame operators for multi-label datasets whose labels may be
missing or uncertain.

The package covers the whole workflow of a multi-label image classifier built on
Spark: label policies for unmentioned and uncertain findings, leak-free group
splits, image statistics and preprocessing, linear heads on frozen embeddings,
and exact distributed metrics (ROC AUC, F1, cross-entropy, confusion counts).

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans it and the work runs on the executors.
"""

from labelkit.vocab import LABELS, PRETRAINED_MEAN, PRETRAINED_STD

__all__ = ["LABELS", "PRETRAINED_MEAN", "PRETRAINED_STD"]
