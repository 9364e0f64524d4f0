"""Document quality: a text classifier whose evidence is pooled by site.

Two logistic models, fitted on labelled documents, read each whole text: is it
well written, and is it abusive.  One document is thin evidence, so its site
(and the section of the site) has a say as well.  Site and section rates are
posterior means of a hierarchy: a section is shrunk toward its site and a site
toward all documents, the more the fewer documents it has.  How strongly is
estimated from the spread of the rates themselves (empirical Bayes).  A
document's log odds then move by how far its section departs from the corpus.

Defined results for odd input: a null or empty text has no evidence of its own
and is rejected; a null site or section forms a group of its own; a table
without labels of both kinds cannot be fitted and raises ``ValueError``; an
empty document table gives an empty result; rows without an id get no verdict
that could be traced to them, and ``keep_good`` leaves them in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources.tables import materialize, table_path

TRAITS = ("symbol_share", "distinct_share", "word_length", "short_share", "log_words")


@dataclass(frozen=True)
class Settings:
    """fit_rows: labelled documents read to fit the models (a bounded sample by
    hash of the id); vocabulary: words each model may use; threshold: least
    probability of being well written, and most of being abusive."""

    fit_rows: int = 20_000
    vocabulary: int = 2_000
    threshold: float = 0.5


def describe(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Words and writing traits of each text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = docs.select(*keep, whole.alias("_text"), F.filter(
        F.split(F.lower(whole), r"[\s.,;:!?]+"), lambda w: w != "").alias("words"))
    n = F.greatest(F.size("words"), F.lit(1))
    letters = F.length(F.regexp_replace("_text", r"[^\p{L}\p{N}]", ""))
    solid = F.greatest(F.length(F.regexp_replace("_text", r"\s", "")), F.lit(1))
    return words.select(
        *keep, "words", (1 - letters / solid).alias("symbol_share"),
        (F.size(F.array_distinct("words")) / n).alias("distinct_share"), F.least(solid / n, F.lit(50)).alias("word_length"),
        (F.size(F.filter("words", lambda w: F.length(w) < 2)) / n).alias("short_share"),
        F.log(n.cast("double")).alias("log_words"))


def _telling_words(sample: DataFrame, label: str, most: int) -> list[str]:
    """The words whose presence says most about a label; at most ``most`` of them."""
    seen = (sample.select(label, F.explode(F.array_distinct("words")).alias("word"))
            .groupBy("word").agg(F.count("word").alias("n"), F.sum(label).alias("hits")).where(F.col("n") >= 5))
    totals = sample.agg(F.count(label).alias("n"), F.sum(label).alias("hits")).first()
    rate = (totals["hits"] + 0.5) / (totals["n"] + 1)
    gain = F.abs(F.col("hits") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    return [r["word"] for r in seen.orderBy(gain.desc(), "word").limit(most).collect()]


def fit(labelled: DataFrame, label: str, settings: Settings) -> PipelineModel:
    """A logistic model of a 0/1 label over described documents."""
    if labelled.select(label).distinct().count() < 2:
        raise ValueError(f"documents labelled both 0 and 1 are needed to learn {label}")
    words = _telling_words(labelled, label, settings.vocabulary) or [""]
    parts = [CountVectorizerModel.from_vocabulary(words, "words", "_held"),
             VectorAssembler(inputCols=["_held", *TRAITS], outputCol="_features")]
    parts[0].setBinary(True)
    ready = PipelineModel(parts).transform(labelled)
    model = LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.002, maxIter=50,
                               probabilityCol="_p", rawPredictionCol="_raw", predictionCol="_said").fit(ready)
    return PipelineModel([*parts, model])


def _apply(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    scored = model.transform(rows).withColumn(name, vector_to_array("_p")[1])
    return scored.drop("_held", "_features", "_p", "_raw", "_said")


def score_texts(docs: DataFrame, labels: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text",
                settings: Settings = Settings()) -> DataFrame:
    """``keep`` columns plus ``quality`` and ``toxicity``, each text judged by itself."""
    known = labels.where("quality is not null and toxic is not null").select(F.col("doc_id").alias(doc_id), "quality", "toxic")
    drawn = known.orderBy(F.xxhash64(doc_id), doc_id).limit(settings.fit_rows)
    if docs.isEmpty():
        return docs.select(*keep, F.lit(0.0).alias("quality"), F.lit(0.0).alias("toxicity"))
    sample = materialize(describe(docs.select(doc_id, text).join(drawn, doc_id), ["quality", "toxic"], text))
    rows = describe(docs, keep, text)
    for label, name in (("quality", "quality"), ("toxic", "toxicity")):
        rows = _apply(fit(sample, label, settings), rows, name)
    written = F.size("words") > 0
    return rows.select(*keep, F.when(written, F.col("quality")).otherwise(0.0).alias("quality"), "toxicity")


def _rates(groups: DataFrame, parent: Column) -> Column:
    """Posterior mean of each group's rate, shrunk toward its parent's rate.

    The weight of the parent, in documents, is the one under which the observed
    spread of the rates would be expected (method of moments)."""
    mean = F.sum("total") / F.sum("n")
    spread = F.sum(F.col("n") * F.pow(F.col("total") / F.col("n"), 2)) / F.sum("n") - mean * mean
    noise = mean * (1 - mean) * F.count("n") / F.sum("n")
    between = F.greatest(spread - noise, F.lit(1e-6))
    weight = groups.agg(F.greatest(F.lit(1.0), F.least(F.lit(1e4), mean * (1 - mean) / between - 1))).scalar()
    return (F.col("total") + weight * parent) / (F.col("n") + weight)


def site_rates(scored: DataFrame, site: str, section: str, value: str) -> DataFrame:
    """Posterior rate of every section of every site, and of the corpus."""
    sections = scored.groupBy(site, section).agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    sites = sections.groupBy(site).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    corpus = sites.agg(F.sum("total") / F.sum("n")).scalar()
    by_site = sites.select(site, _rates(sites, corpus).alias("site_rate"))
    return (sections.join(by_site, site)
            .select(site, section, _rates(sections, F.col("site_rate")).alias("rate"), corpus.alias("corpus_rate")))


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
          section: str = "lang", settings: Settings = Settings()) -> DataFrame:
    """One row per document: pooled quality, toxicity, its section's rate and whether to keep it."""
    groups = docs.withColumns({site: F.coalesce(F.col(site), F.lit("")), section: F.coalesce(F.col(section), F.lit(""))})
    scored = materialize(score_texts(groups, labels, [doc_id, site, section], doc_id, text, settings))
    rates = site_rates(scored, site, section, "quality")
    moved = _logit(F.col("quality")) + _logit(F.col("rate")) - _logit(F.col("corpus_rate"))
    pooled = F.when(F.col("quality") > 0, 1 / (1 + F.exp(-moved))).otherwise(0.0)
    return (scored.join(rates, [site, section])
            .select(doc_id, pooled.alias("quality"), "toxicity", F.col("rate").alias("site_quality"))
            .withColumn("keep", (F.col("quality") >= settings.threshold) & (F.col("toxicity") < settings.threshold)))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents worth keeping, with all their columns."""
    poor = judge(docs, labels, doc_id, **options).where(~F.coalesce("keep", F.lit(False))).select(doc_id)
    return docs.join(poor, doc_id, "left_anti").select(*docs.columns)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that passes, with its quality, toxicity and the quality of its site's section."""
    return judge(spark.read.parquet(table_path(root, "documents")),
                 spark.read.parquet(table_path(root, "labels"))).where("keep").drop("keep")
