"""Quality classifier: a document's own evidence combined with what its site is like.

A linear classifier gives each document a probability. Hosts and the paths below them get
posteriors from the mean probability of their documents, each shrunk towards the level
above it: much where documents are few, little where they are many. The site's
posterior then takes the place of the global prior in the document's odds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelkit.llm.ordering import group_key
from labelkit.llm.tables import read_corpus, settle

#: Words, and runs of signs such as "||", "!!" or "$$$" that mark up or decorate text.
TOKENS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]{2,}|[|#*=<>{}]"


def _with_repetition(df: DataFrame) -> DataFrame:
    distinct = F.size(F.array_distinct("tokens")) / F.greatest(F.size("tokens"), F.lit(1))
    return df.withColumn("repetition", 1 - F.when(F.size("tokens") > 0, distinct).otherwise(1.0))


def _tokens(df: DataFrame, text: str) -> DataFrame:
    split = RegexTokenizer(inputCol="content", outputCol="tokens", pattern=TOKENS, gaps=False)
    return _with_repetition(split.transform(df.withColumn("content", F.coalesce(text, F.lit("")))).drop("content"))


def telling_terms(tokens: DataFrame, label: str, terms: int) -> list[str]:
    """The ``terms`` terms whose presence depends most on a 0/1 label, by the chi-square statistic."""
    n, positive = tokens.agg(F.count("*"), F.coalesce(F.sum(label), F.lit(0))).first()
    seen = tokens.select(label, F.explode(F.array_distinct("tokens")).alias("term"))
    counts = seen.groupBy("term").agg(F.count("*").alias("n"), F.sum(label).alias("yes")).where(f"n >= 3 and n < {n}")
    gap = F.col("yes") * F.lit(float(n)) - F.col("n") * F.lit(float(positive))
    ranked = counts.orderBy((gap * gap / (F.col("n") * (n - F.col("n")))).desc(), "term").limit(terms)
    return [r["term"] for r in ranked.select("term").collect()]


def fit_classifier(labelled: DataFrame, text: str, labels: Sequence[str], terms: int = 200) -> PipelineModel:
    """One logistic model per 0/1 column of ``labels``, on the presence of the terms that tell its
    classes apart best and on how repetitive the text is. Equal texts count once. The penalty on
    absolute weights drops terms that only stand beside telling ones."""
    tokens = _tokens(labelled.dropDuplicates([text]), text).drop(text).cache()
    vocabulary = sorted({t for label in labels for t in telling_terms(tokens, label, terms)}) or ["-"]
    count = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="terms").setBinary(True)
    join = VectorAssembler(inputCols=["terms", "repetition"], outputCol="features")
    models = [
        LogisticRegression(
            labelCol=label,
            probabilityCol=f"{label}_probability",
            rawPredictionCol=f"{label}_raw",
            predictionCol=f"{label}_predicted",
            regParam=0.002,
            elasticNetParam=1.0,
            maxIter=40,
        )
        for label in labels
    ]
    try:
        return Pipeline(stages=[count, join, *models]).fit(tokens)
    finally:
        tokens.unpersist()


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, above: Column) -> Column:
    """The group's mean pulled towards ``above`` by the weight of ``strength`` documents."""
    return (F.col("total") + F.col("strength") * above) / (F.col("n") + F.col("strength"))


def site_posteriors(scored: DataFrame, host: str = "host_key", path: str = "path_key", p: str = "evidence") -> DataFrame:
    """``prior`` (global mean) and ``posterior`` for each host and path, by grouped sums.

    Each level's strength follows from the spread of its groups' means (method of moments):
    groups no more different than chance would make them are pulled together fully."""
    paths = settle(scored.groupBy(host, path).agg(F.count("*").alias("n"), F.sum(p).alias("total")))
    hosts = paths.groupBy(host).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    def strength(groups: DataFrame) -> tuple[float, float]:
        s = groups.agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"), F.count("*").alias("groups"),
            F.sum(F.col("total") * F.col("total") / F.col("n")).alias("squares"),
        ).first()
        if not s["n"]:
            return 0.5, 1.0
        mean = s["total"] / s["n"]
        noise = mean * (1 - mean)
        between = (s["squares"] / s["n"] - mean * mean) - noise * s["groups"] / s["n"]
        return mean, min(max(noise / max(between, 1e-9), 1.0), 1e6)

    mean, of_hosts = strength(hosts)
    _, of_paths = strength(paths)
    hosts = hosts.withColumn("strength", F.lit(of_hosts))
    hosts = hosts.select(host, _shrunk(hosts, F.lit(mean)).alias("host_posterior"))
    paths = paths.join(hosts, host).withColumn("strength", F.lit(of_paths))
    return paths.select(host, path, F.lit(mean).alias("prior"), _shrunk(paths, F.col("host_posterior")).alias("posterior"))


def classify_quality(
    df: DataFrame, labelled: DataFrame, text: str = "text", host: str = "source", path: str = "lang", reject_below: float = 0.5
) -> DataFrame:
    """Add ``evidence`` (the text's own probability of being good), ``site`` (its site's posterior),
    ``quality`` (both combined, 0 to 1) and ``kept`` (``quality`` of ``reject_below`` or more).

    ``labelled`` holds ``text``, ``quality`` and ``toxic`` (0 or 1). Good texts are of high
    quality and not toxic. Null and empty texts count as texts without terms; null
    hosts and paths are sites of their own. Without labelled texts nothing tells good ones apart, and
    all have a quality of one half. Old columns of the new names are replaced."""
    new = ("evidence", "site", "quality", "kept")
    packed = df.select(
        F.struct(*(df[c] for c in df.columns if c.lower() not in new)).alias("row"),
        df[text].alias("text"),
        group_key(df[host]).alias("host_key"),
        group_key(df[path]).alias("path_key"),
    )
    if labelled.isEmpty():
        half = F.lit(0.5)
        return packed.select("row.*", half.alias("evidence"), half.alias("site"), half.alias("quality"), (half >= reject_below).alias("kept"))
    model = fit_classifier(labelled.select(F.coalesce(text, F.lit("")).alias("text"), "quality", "toxic"), "text", ["quality", "toxic"])
    scored = model.transform(_tokens(packed, "text"))
    yes = lambda label: F.get(vector_to_array(f"{label}_probability"), F.lit(1))
    scored = scored.select("row", "host_key", "path_key", (yes("quality") * (1 - yes("toxic"))).alias("evidence"))
    sites = site_posteriors(scored)
    odds = _logit(F.col("evidence")) - _logit(F.col("prior")) + _logit(F.col("posterior"))
    out = scored.join(sites, ["host_key", "path_key"]).withColumn("quality", 1 / (1 + F.exp(-odds)))
    return out.select(
        "row.*", "evidence", F.col("posterior").alias("site"), "quality", (F.col("quality") >= reject_below).alias("kept")
    )


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """The texts of up to ``most`` labelled documents, drawn by a hash of their ids. The bound
    keeps the training sample small enough to send to every task."""
    sample = labels.where("quality is not null and toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return settle(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality", "toxic"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document, with its source as host and its language as the level below."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = classify_quality(docs, labelled_documents(docs, read_corpus(spark, data_dir, "labels")))
    return judged.select("doc_id", "evidence", "site", "quality", "kept")
