"""Category prediction for fused companies that have no category.

A multinomial naive Bayes model is trained on fused companies whose category list has a non-empty
element, using the words of the name and of the whole description as features (hashed to places of a
fixed-size vector); a company counts once per copy for each category in its list, so the model learns
which words go with each category. It then scores the companies without any category. The model is a
Spark table of word counts per category, so the vector keeps its length however many categories there
are. Texts are scored in large groups that each meet the whole model once, so what is moved grows with
the texts and never with texts times categories.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.operators.multiplicity import content_id, expand
from recordfuse.plans import company as C
from recordfuse.session import materialize

#: Places of the hashed word vector.
HASH_FEATURES = 1 << 15
#: Texts that meet one copy of the model, once there are enough for every core.
GROUP_TEXTS = 200_000
#: Labels and words scored at a time, which bounds the memory of a task.
LABEL_BLOCK = 64
WORD_BLOCK = 1 << 14


def _features_text() -> F.Column:
    return F.concat_ws(" ", F.coalesce(F.col("name"), F.lit("")), F.coalesce(F.col("description"), F.lit("")))


def _words() -> Column:
    """The words of `text` as places of the vector."""
    return F.transform(F.filter(F.split(F.lower("text"), r"\W+"), lambda w: w != ""), lambda w: F.pmod(F.hash(w), F.lit(HASH_FEATURES)))


def fit_category_model(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model on rows with `text`, `labels` (an array without NULLs) and a count of copies.

    Returns (word, label, gain) for the words that occur with a label, and (label, prior, cost). A text's
    score for a label is its prior, less the cost of each word, plus the gains of its words there."""
    each = labelled.select(_words().alias("words"), F.explode("labels").alias("label"), F.col(C.COUNT).alias("copies"))
    counts = materialize(each.select(F.explode("words").alias("word"), "label", "copies").groupBy("word", "label").agg(F.sum("copies").alias("n")))
    totals = counts.groupBy("label").agg(F.sum("n").alias("total"))
    priors = each.groupBy("label").agg(F.log(F.sum("copies") + 1.0).alias("prior"))
    cost = F.log(F.coalesce("total", F.lit(0)) + float(HASH_FEATURES))
    labels = materialize(priors.join(totals, "label", "left").select("label", "prior", cost.alias("cost")))
    return counts.select("word", "label", F.log(F.col("n") + 1.0).alias("gain")), labels


def _scorer():
    """The scoring of one group of texts; a function of its own for Spark to send to its tasks."""

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        """The best label of each text (of equally good ones the last by name) and its posterior."""
        texts, model = texts.combine_chunks(), model.combine_chunks()
        if not texts.num_rows or not model.num_rows:
            return pa.table({"_text": texts["_text"].slice(0, 0), "predicted_category": pa.array([], pa.string()), "confidence": pa.array([], pa.float64())})
        names = model["label"].to_pylist()
        order = sorted(range(len(names)), key=lambda i: names[i].encode(), reverse=True)
        prior, cost = (model[c].to_numpy() for c in ("prior", "cost"))
        known, gains = model["words"], model["gains"]
        words = texts["words"].combine_chunks()
        ends = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        flat = words.flatten().to_numpy(zero_copy_only=False)
        lengths = np.diff(ends, prepend=0) - 1  # the last place of each text is no word
        cuts = [0, *np.flatnonzero(np.diff(ends // WORD_BLOCK)) + 1, len(ends)]

        best, chosen, total = np.full(len(ends), -np.inf), np.zeros(len(ends), np.int64), np.zeros(len(ends))
        for at in range(0, len(order), LABEL_BLOCK):
            block = np.array(order[at : at + LABEL_BLOCK])
            table = np.zeros((HASH_FEATURES + 1, len(block)))
            for j, label in enumerate(block):
                table[known[int(label)].values.to_numpy(), j] = gains[int(label)].values.to_numpy()
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                first = ends[low - 1] if low else 0
                starts = np.concatenate(([0], ends[low : high - 1] - first))
                scores = np.add.reduceat(table[flat[first : ends[high - 1]]], starts, axis=0)
                scores += prior[block] - lengths[low:high, None] * cost[block]
                top = scores.max(axis=1)
                better = top > best[low:high]
                highest = np.maximum(top, best[low:high])
                total[low:high] = total[low:high] * np.exp(best[low:high] - highest) + np.exp(scores - highest[:, None]).sum(axis=1)
                chosen[low:high] = np.where(better, block[scores.argmax(axis=1)], chosen[low:high])
                best[low:high] = highest
        return pa.table({"_text": texts["_text"], "predicted_category": model["label"].take(pa.array(chosen)), "confidence": pa.array(1 / total)})

    return score


def predict_categories(model: DataFrame, labels: DataFrame, rows: DataFrame) -> DataFrame:
    """Add predicted_category and confidence (the posterior of the chosen label) to rows with `text`."""
    words = F.array_append(_words(), F.lit(HASH_FEATURES)).alias("words")  # never empty: a place without gains ends each text
    texts = materialize(rows.select("text").distinct().select(content_id(["text"]).alias("_text"), words))
    n = texts.count()
    groups = max(min(rows.sparkSession.sparkContext.defaultParallelism, n // 1_000), math.ceil(n / GROUP_TEXTS), 1)

    listed = model.groupBy("label").agg(F.collect_list(F.struct("word", "gain")).alias("known"))
    nothing = F.array().cast("array<struct<word:int,gain:double>>")
    packed = labels.join(listed, "label", "left").withColumn("known", F.coalesce("known", nothing))
    packed = materialize(packed.select("label", "prior", "cost", F.col("known.word").alias("words"), F.col("known.gain").alias("gains")))
    copies = packed.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    dealt = texts.withColumn("_group", F.pmod(F.col("_text.a"), F.lit(groups)).cast("int"))
    schema = "_text struct<a:bigint,b:bigint>, predicted_category string, confidence double"
    scored = dealt.groupBy("_group").cogroup(copies.groupBy("_group")).applyInArrow(_scorer(), schema)
    return rows.withColumn("_text", content_id(["text"])).join(materialize(scored), "_text", "left").drop("_text")


def known_categories() -> F.Column:
    """The distinct non-empty categories of a fused row, trimmed (an empty list when none)."""
    items = F.transform(F.coalesce(F.col("categories"), F.array().cast("array<string>")), lambda x: F.trim(x))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def labelled_companies(weighted: DataFrame) -> DataFrame:
    """Training rows (text, labels, copies): the fused companies that have any category."""
    return weighted.select(_features_text().alias("text"), known_categories().alias("labels"), C.COUNT).where(F.size("labels") > 0)


def category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """For every fused company without a category: domain, name, city, predicted_category
    and confidence, one row per fused row."""
    weighted = materialize(C.company_master_weighted(C.Sources.from_folder(spark, folder)))
    model, labels = fit_category_model(labelled_companies(weighted))
    unknown = weighted.where(F.size(known_categories()) == 0).withColumn("text", _features_text())
    scored = predict_categories(model, labels, unknown)
    return expand(scored.select("domain", "name", "city", "predicted_category", F.col("confidence").cast("double"), C.COUNT), C.COUNT)
