"""What a correction of the data or of the link rules would change, to decide whether to adopt it.

Each report is a function of (spark, folder), like those in `reports`."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.text import canonical_domain, last_digits
from recordfuse.operators.clean import has_dot
from recordfuse.operators.multiplicity import content_id
from recordfuse.plans import company as C
from recordfuse.plans.company import COUNT, CompanyOptions, Sources
from recordfuse.session import materialize

#: Corrected options that `linked_rows_by_rule_variant` compares with the defaults.
VARIANTS = {
    "cross_source_match": CompanyOptions(website_anchor_fallback=True),
    "strict_rules": CompanyOptions(strict_either=True),
    "blank_as_null": CompanyOptions(blanks_as_null=True),
}


def _total(value: F.Column) -> F.Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def _rows_from_structs(totals: DataFrame, structs: list[F.Column]) -> DataFrame:
    """One row per struct of a one-row table."""
    return totals.select(F.inline(F.array(*structs)))


def linked_rows_by_rule_variant(spark: SparkSession, folder: str) -> DataFrame:
    """For each corrected option, the rows of its fused table and how many it gains and loses against
    the default one. Rows are compared by content id, in one grouping for all variants."""
    sources = Sources.from_folder(spark, folder)
    names = ("default", *VARIANTS)
    # Variants over the same cleaned rows mostly link the same records, which are fused once for all of them.
    inputs: dict[bool, list[str]] = {False: [], True: []}
    for name, opts in {"default": C.DEFAULT, **VARIANTS}.items():
        inputs[opts.blanks_as_null].append(name)
    counts = None
    for blanks_as_null, variants in inputs.items():
        collapsed = C.collapsed_sources(sources, CompanyOptions(blanks_as_null=blanks_as_null))
        ids = None
        for name in variants:
            linked = C.linked_ids(collapsed, VARIANTS.get(name, C.DEFAULT)).select("*", *[F.lit(int(v == name)).alias(v) for v in names])
            ids = linked if ids is None else ids.unionByName(linked)
        if len(variants) > 1:
            ids = materialize(ids.groupBy("d_id", "s_id", "w_id").agg(*[F.max(v).alias(v) for v in names]))
        rows = C.attach_sides(ids, collapsed)
        table = C.fused(rows, extra=names).select(content_id(C.MASTER_COLUMNS).alias("row"), *[(F.col(v) * F.col(COUNT)).alias(v) for v in names])
        counts = table if counts is None else counts.unionByName(table)
    per_row = counts.groupBy("row").agg(*[F.sum(v).alias(v) for v in names])
    more = {v: F.col(v) - F.col("default") for v in VARIANTS}
    totals = per_row.agg(
        *[
            F.struct(
                F.lit(v).alias("variant"),
                _total(F.col(v)).alias("rows"),
                _total(F.greatest(more[v], F.lit(0))).alias("gained"),
                _total(F.greatest(-more[v], F.lit(0))).alias("lost"),
            ).alias(v)
            for v in VARIANTS
        ]
    )
    return _rows_from_structs(totals, [F.col(v) for v in VARIANTS])


def domain_canonical_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Per domain without scheme, 'www.', port and path: its spellings in the cleaned sources, its linked
    rows, and how many would be gained and lost if links compared these forms instead of the domains."""
    c = C.collapsed_sources(Sources.from_folder(spark, folder))
    by_form = replace(
        c,
        directory=c.directory.withColumn("d_domain", canonical_domain("d_domain")),
        social=c.social.withColumn("s_domain", canonical_domain("s_domain")),
        website=c.website.withColumn("w_root_domain", canonical_domain("w_root_domain")),
    )
    now = C.linked_ids(c).select("*", F.lit(1).alias("now"), F.lit(0).alias("then"))
    then = C.linked_ids(by_form).select("*", F.lit(0).alias("now"), F.lit(1).alias("then"))
    ids = materialize(now.unionByName(then).groupBy("d_id", "s_id", "w_id").agg(F.max("now").alias("now"), F.max("then").alias("then")))
    domain = F.coalesce("d_domain", "s_domain", "w_root_domain")
    spelling = F.when(F.col("now") == 1, domain).alias("spelling")
    rows = C.attach_sides(ids, c).select(canonical_domain(domain).alias("domain"), spelling, "now", "then", COUNT)
    return rows.groupBy("domain").agg(
        F.countDistinct("spelling").alias("spellings"),
        _total(F.col(COUNT) * F.col("now")).alias("linked_rows"),
        _total(F.when(F.col("now") == 0, F.col(COUNT))).alias("gained"),
        _total(F.when(F.col("then") == 0, F.col(COUNT))).alias("lost"),
    )


def missing_domain_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows without a usable domain, with the number of domains that rows of the same name (in any
    case) and phone (in any layout) carry in any source, and that domain if there is just one."""
    s = Sources.from_folder(spark, folder)
    parts = [
        ("directory", C.normalized_directory(s.directory), "domain", "name"),
        ("social", C.normalized_social(s.social), "domain", "name"),
        ("website", C.normalized_website(s.website), "root_domain", "site_name"),
    ]
    rows = None
    for source, df, domain, name in parts:
        part = df.select(F.lit(source).alias("source"), F.col(name).alias("name"), "phone", F.col(domain).alias("domain"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("_name", F.when(F.col("name") != "", F.lower("name"))).withColumn("_phone", last_digits("phone"))
    usable = F.coalesce(has_dot("domain"), F.lit(False))
    form = canonical_domain("domain")
    known = rows.where(usable & F.col("_name").isNotNull() & F.col("_phone").isNotNull()).where(has_dot(form))
    # Stored, so that the join with many rows of one name and phone can be split.
    found = materialize(known.groupBy("_name", "_phone").agg(F.countDistinct(form).alias("_n"), F.min(form).alias("_domain")))
    return rows.where(~usable).join(found, ["_name", "_phone"], "left").select(
        "source", "name", "phone", F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("_n") == 1, F.col("_domain")).alias("recovered_domain")
    )


def inferred_type_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per source column: its present values, those that are whole numbers, those of them that lose
    characters when read as numbers (leading zeros, plus signs), and whether type inference would turn
    the column into whole numbers."""
    s = Sources.from_folder(spark, folder)
    out = None
    for source, df, spec in (("directory", s.directory, C.DIRECTORY_SPEC), ("social", s.social, C.SOCIAL_SPEC), ("website", s.website, C.WEBSITE_SPEC)):
        counts = []
        for column, _ in spec:
            value = F.col(column)
            whole = value.rlike(r"\A[+-]?[0-9]+\z")
            counts.append(
                F.struct(
                    F.count(F.when(value != "", 1)).alias("present"),
                    F.count(F.when(whole, 1)).alias("whole_numbers"),
                    F.count(F.when(whole & ~value.rlike(r"\A(0|-?[1-9][0-9]*)\z"), 1)).alias("altered"),
                ).alias(column)
            )
        measures = ("present", "whole_numbers", "altered")
        named = [F.struct(F.lit(source).alias("source"), F.lit(c).alias("column"), *[F.col(c)[m].alias(m) for m in measures]) for c, _ in spec]
        part = _rows_from_structs(df.agg(*counts), named)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("becomes_whole_number", (F.col("present") > 0) & (F.col("present") == F.col("whole_numbers")))
