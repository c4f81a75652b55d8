"""The likeliest value of each field where sources disagree.

Instead of trusting the sources in a fixed order, their reliability is learned: a value is as likely as the
weights of the sources that claim it, and a source weighs as much as its claims are likely on average. Both
are worked out in turn until they settle. Only the number of values that each combination of sources claims
matters for that, so places are counted by this pattern once and the turns run on the counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.text import last_digits
from recordfuse.plans import company as C
from recordfuse.session import materialize

SOURCES = ("directory", "social", "website")
TOLERANCE = 1e-9
FIELDS = {
    "name": ("name", "name", "site_name"),
    "address": ("address", "address", None),
    "zip_code": ("zip_code", "zip_code", None),
    "city": ("city", "city", "main_city"),
    "region_name": ("region_name", "region_name", "main_region"),
    "country_name": ("country_name", "country_name", "main_country"),
}
_PLACE = ["domain", "phone", "field"]
# Sources that claim a value, as bits of one number.
_MASKS = range(1, 1 << len(SOURCES))


def claimed_values(spark: SparkSession, folder: str) -> DataFrame:
    """(domain, phone, field, value, claimed): each value claimed for a field of a place, and by which sources."""
    src = C.Sources.from_folder(spark, folder)
    tables = (
        C.cleaned_directory(C.normalized_directory(src.directory)),
        C.cleaned_social(C.normalized_social(src.social)),
        C.cleaned_website(C.normalized_website(src.website)).withColumnRenamed("root_domain", "domain"),
    )

    def claims(i: int) -> DataFrame:
        fields = [F.struct(F.lit(f).alias("field"), F.lower(names[i]).alias("value")) for f, names in FIELDS.items() if names[i]]
        rows = tables[i].select("domain", last_digits("phone").alias("phone"), F.explode(F.array(*fields)).alias("c"))
        return rows.select("domain", "phone", "c.*", F.lit(1 << i).alias("claimed")).where("phone IS NOT NULL AND value <> ''")

    every = reduce(DataFrame.unionByName, map(claims, range(len(SOURCES))))
    return materialize(every.groupBy(*_PLACE, "value").agg(F.bit_or("claimed").alias("claimed")))


def _weight(mask: int | Column, weights: list[float]) -> float | Column:
    if isinstance(mask, int):
        return sum(w for i, w in enumerate(weights) if mask >> i & 1)
    return F.element_at(F.array(*[F.lit(float(_weight(m, weights))) for m in _MASKS]), mask)


def learned_weights(values: DataFrame) -> list[float]:
    """The weight of each source, from the result of `claimed_values`."""
    counts = [F.count_if(F.col("claimed") == m).alias(f"n{m}") for m in _MASKS]
    patterns = values.groupBy(*_PLACE).agg(*counts, F.bit_or("claimed").alias("claimed"))
    patterns = patterns.where(F.bit_count("claimed") > 1).groupBy(*[f"n{m}" for m in _MASKS]).agg(F.count(F.lit(1)).alias("places"))
    patterns = materialize(patterns.coalesce(8))
    weights, moved = [1.0] * len(SOURCES), 1.0
    while moved > TOLERANCE:
        total = sum((F.col(f"n{m}") * _weight(m, weights) for m in _MASKS), F.lit(0.0))
        found = []
        for i in range(len(SOURCES)):
            own = [m for m in _MASKS if m >> i & 1]
            likely = sum((F.col(f"n{m}") * _weight(m, weights) for m in own), F.lit(0.0)) / total
            found += [F.sum(likely * F.col("places")), F.sum(sum((F.col(f"n{m}") for m in own), F.lit(0)) * F.col("places"))]
        sums = patterns.agg(*found).first()
        new = [sums[2 * i] / sums[2 * i + 1] if sums[2 * i + 1] else w for i, w in enumerate(weights)]
        moved = max(abs(a - b) for a, b in zip(new, weights, strict=True))
        weights = new
    return weights


def field_truth(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest value of each field of a place (a domain and the last nine digits of a phone) and its
    confidence, the share of the claims' weight that is behind it."""
    values = claimed_values(spark, folder)
    weighed = values.withColumn("weight", _weight(F.col("claimed"), learned_weights(values)))
    places = weighed.groupBy(*_PLACE).agg(F.sum("weight").alias("total"), F.max("weight").alias("most"))
    near = F.col("weight") / F.col("total") >= F.col("most") / F.col("total") - TOLERANCE
    best = weighed.join(places, _PLACE).where(near).withColumn("confidence", F.col("weight") / F.col("total"))
    return best.groupBy(*_PLACE).agg(F.min(F.struct("value", "confidence")).alias("best")).select(*_PLACE, "best.*")


def source_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How reliable each source is: the average confidence of its claims where others make claims too."""
    weights = learned_weights(claimed_values(spark, folder))
    return spark.createDataFrame(list(zip(SOURCES, weights, strict=True)), "source string, weight double")
