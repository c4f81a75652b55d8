"""Reports over the company job, each a function of (spark, folder) returning a DataFrame.

`folder` holds the three source tables as Parquet (`directory_listings.parquet`,
`social_pages.parquet`, `website_profiles.parquet`). Row-level reports expand copy counts
back into rows; aggregate reports weight by the counts instead of expanding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordfuse.functions.arrays import render_array, render_json_array
from recordfuse.functions.text import digits_only
from recordfuse.operators import approx, profile
from recordfuse.operators.clean import (
    INVALID_KEY,
    MISSING_KEY,
    NAMELESS_SHARED,
    ambiguous_rows,
    drop_ambiguous,
    key_frequency,
    with_key_frequency,
)
from recordfuse.operators.link import link_pairs
from recordfuse.operators.fuse import survive
from recordfuse.operators.multiplicity import expand, weighted_count
from recordfuse.operators.profile import count_if
from recordfuse.plans import company as C
from recordfuse.plans.company import COUNT, CompanyOptions, Sources
from recordfuse.session import materialize
from recordfuse.sources.schema import schema_report


def _sources(spark: SparkSession, folder: str) -> Sources:
    return Sources.from_folder(spark, folder)


# ---------------------------------------------------------------- normalised and cleaned sources


def directory_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Directory listings projected onto the 15 used columns, trimmed and case-folded."""
    return C.normalized_directory(_sources(spark, folder).directory)


def social_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Social pages projected onto the 16 used columns, trimmed and case-folded."""
    return C.normalized_social(_sources(spark, folder).social)


def website_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Website profiles projected onto the 11 used columns, trimmed and case-folded."""
    return C.normalized_website(_sources(spark, folder).website)


def directory_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows with a dotted domain, minus nameless rows on shared domains."""
    return C.cleaned_directory(directory_normalized(spark, folder))


def social_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Social pages with a dotted domain."""
    return C.cleaned_social(social_normalized(spark, folder))


def website_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Website profiles with a present, dotted root domain."""
    return C.cleaned_website(website_normalized(spark, folder))


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every normalised row that cleaning removes, with the first rule it fails."""
    return C.quarantined(_sources(spark, folder))


# ---------------------------------------------------------------- links


def directory_social_links(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer link of cleaned directory rows and social pages under the field rules."""
    c = C.collapsed_sources(_sources(spark, folder))
    rows = C.directory_social_rows(c)
    return expand(rows.select(*C.D_COLS, *C.S_COLS, COUNT), COUNT)


def three_source_links(spark: SparkSession, folder: str) -> DataFrame:
    """The directory-social link joined with website profiles, anchored on the directory."""
    linked = C.linked_sources(_sources(spark, folder))
    return expand(linked.select(*C.D_COLS, *C.S_COLS, *C.W_COLS, COUNT), COUNT)


# Rows of each side that one task pairs at a time where a domain has more.
PAIRED_ROWS = 3_000


def _domain_pairs(d: DataFrame, s: DataFrame) -> DataFrame:
    """Every pair of a social and a directory record on one domain. The records of a domain with very many are
    dealt into blocks of about PAIRED_ROWS, and each block of one side meets each of the other as work of its own."""
    counts = key_frequency(d, "d_domain", "d_rows").join(key_frequency(s, "s_domain", "s_rows"), F.col("d_domain") == F.col("s_domain"))
    blocks = {side: F.ceil(F.col(f"{side}_rows") / PAIRED_ROWS).cast("int").alias(f"{side}_blocks") for side in "ds"}
    many = materialize(counts.where(F.greatest("d_rows", "s_rows") > PAIRED_ROWS).select(F.col("d_domain").alias("_domain"), *blocks.values()))

    def dealt(table: DataFrame, side: str, other: str) -> DataFrame:
        rows = table.join(many, F.col(f"{side}_domain") == F.col("_domain"), "left")
        own = F.pmod(F.xxhash64(f"{side}_id"), F.coalesce(f"{side}_blocks", F.lit(1))).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.coalesce(f"{other}_blocks", F.lit(1)) - 1))
        return rows.select(*table.columns, own.alias(f"_{side}"), met.alias(f"_{other}"))

    left, right = dealt(s, "s", "d").alias("s"), dealt(d, "d", "s").alias("d")
    same = (F.col("s_domain") == F.col("d_domain")) & (F.col("s._s") == F.col("d._s")) & (F.col("s._d") == F.col("d._d"))
    return left.join(right, same).select(*s.columns, *d.columns)


def directory_social_domain_links(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join of cleaned social pages and directory rows on domain alone.

    Pairs are an equi-join of the collapsed tables (every pair on a domain is output, so
    the work is the output's size; domains with very many rows are split into blocks); rows without a
    partner domain come from anti joins on the domain.
    """
    c = C.collapsed_sources(_sources(spark, folder))
    d, s = c.directory, c.social
    pairs = _domain_pairs(d, s)
    s_alone = s.join(d.select(F.col("d_domain").alias("s_domain")).distinct(), "s_domain", "left_anti")
    d_alone = d.join(s.select(F.col("s_domain").alias("d_domain")).distinct(), "d_domain", "left_anti")
    rows = pairs.unionByName(s_alone, allowMissingColumns=True).unionByName(d_alone, allowMissingColumns=True)
    n = F.coalesce(F.col("s_n"), F.lit(1)) * F.coalesce(F.col("d_n"), F.lit(1))
    return expand(rows.select(*C.S_COLS, *C.D_COLS, n.alias(COUNT)), COUNT)


# ---------------------------------------------------------------- the fused table


def linked_record_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each fused row with the content keys of the directory, social and website records it
    was built from (NULL for an absent side), so a fused value can be traced to its source
    record. Keys are stable for the same record content."""
    linked = C.linked_sources(_sources(spark, folder))
    rows = linked.select(
        *survive(C.FUSED_FIELDS),
        C.categories().alias("categories"),
        C.record_key("d").alias("directory_record"),
        C.record_key("s").alias("social_record"),
        C.record_key("w").alias("website_record"),
        COUNT,
    ).where(F.col("domain").isNotNull())
    return expand(rows, COUNT)


def _master(spark: SparkSession, folder: str, opts: CompanyOptions = C.DEFAULT) -> DataFrame:
    return C.company_master_weighted(_sources(spark, folder), opts)


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    """The fused company table."""
    return expand(_master(spark, folder), COUNT)


def company_master_export(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table as written to a flat file: categories rendered as '[a, b]'."""
    m = _master(spark, folder)
    return expand(m.select(*C.SCALAR_COLUMNS, render_array(F.col("categories")).alias("categories_array"), COUNT), COUNT)


def company_master_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table with categories as a JSON array text."""
    m = _master(spark, folder)
    return expand(m.select(*C.SCALAR_COLUMNS, render_json_array(F.col("categories")).alias("categories_json"), COUNT), COUNT)


def company_master_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first `rows` rows of the fused table, as the job prints before writing."""
    return expand(_master(spark, folder).limit(rows), COUNT, spread=False).limit(rows)


def company_master_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table without exact repeated rows."""
    return _master(spark, folder).select(*C.MASTER_COLUMNS).distinct()


def company_master_clean_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table with trimmed, de-duplicated categories and a missing list as empty."""
    return expand(_master(spark, folder, CompanyOptions(clean_categories=True)), COUNT)


def company_master_cross_source_match(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table where websites are compared with the directory value, or the social
    value when the directory has none."""
    return expand(_master(spark, folder, CompanyOptions(website_anchor_fallback=True)), COUNT)


def company_master_strict_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table where either-or rules need an equal pair or no comparable pair."""
    return expand(_master(spark, folder, CompanyOptions(strict_either=True)), COUNT)


def company_master_blank_as_null(spark: SparkSession, folder: str) -> DataFrame:
    """The fused table with values that are blank after trimming treated as missing."""
    return expand(_master(spark, folder, CompanyOptions(blanks_as_null=True)), COUNT)


# ---------------------------------------------------------------- domain counts


def directory_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised directory rows per domain."""
    return key_frequency(directory_normalized(spark, folder), "domain")


def social_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised social pages per domain."""
    return key_frequency(social_normalized(spark, folder), "domain")


def directory_with_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalised directory row with the number of directory rows sharing its domain."""
    d = directory_normalized(spark, folder)
    return with_key_frequency(d, "domain").select(*d.columns, "number")


def top_shared_domains(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The `top` domains carrying the most cleaned directory rows, ties by domain."""
    counts = key_frequency(directory_cleaned(spark, folder), "domain", "rows")
    best = counts.orderBy(F.col("rows").desc(), F.col("domain").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("domain").asc()))
    return best.select(rank.cast("int").alias("rank"), "domain", "rows")


def domain_block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per domain in each cleaned source and the candidate pairs the domain creates."""
    d = key_frequency(directory_cleaned(spark, folder), "domain", "d_rows")
    s = key_frequency(social_cleaned(spark, folder), "domain", "s_rows")
    w = key_frequency(website_cleaned(spark, folder).withColumnRenamed("root_domain", "domain"), "domain", "w_rows")
    sizes = d.join(s, "domain", "full").join(w, "domain", "full").na.fill(0, ["d_rows", "s_rows", "w_rows"])
    return sizes.select(
        "domain", "d_rows", "s_rows", "w_rows",
        (F.col("d_rows") * F.col("s_rows")).alias("ds_pairs"),
        (F.col("d_rows") * F.col("w_rows")).alias("dw_pairs"),
    )


def domain_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Usable domains by the combination of sources that carry them."""
    d = directory_cleaned(spark, folder).select("domain", F.lit(1).alias("src"))
    s = social_cleaned(spark, folder).select("domain", F.lit(2).alias("src"))
    w = website_cleaned(spark, folder).select(F.col("root_domain").alias("domain"), F.lit(4).alias("src"))
    per_domain = d.unionByName(s).unionByName(w).groupBy("domain").agg(F.bit_or("src").alias("mask"))
    label = F.concat_ws(
        "+",
        F.when(F.col("mask").bitwiseAND(1) != 0, F.lit("D")),
        F.when(F.col("mask").bitwiseAND(2) != 0, F.lit("S")),
        F.when(F.col("mask").bitwiseAND(4) != 0, F.lit("W")),
    )
    return per_domain.groupBy(label.alias("sources")).agg(F.count(F.lit(1)).alias("domains"))


def chain_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Directory businesses listed at two or more addresses under one name and domain."""
    d = directory_cleaned(spark, folder).where(F.col("name").isNotNull())
    return (
        d.groupBy("domain", "name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("address").alias("addresses"),
            F.countDistinct("city").alias("cities"),
        )
        .where(F.col("addresses") >= 2)
        .select("domain", "name", "rows", F.col("addresses").cast("long"), F.col("cities").cast("long"))
    )


# ---------------------------------------------------------------- data-quality checks


def null_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing directory names and domains, and missing social domains."""
    no = F.lit(False)
    d = directory_normalized(spark, folder).select(
        F.col("name").isNull().alias("a"), F.col("domain").isNull().alias("b"), no.alias("c"))
    s = social_normalized(spark, folder).select(no.alias("a"), no.alias("b"), F.col("domain").isNull().alias("c"))
    return d.unionByName(s).agg(
        count_if(F.col("a")).alias("directory_null_name"),
        count_if(F.col("b")).alias("directory_null_domain"),
        count_if(F.col("c")).alias("social_null_domain"),
    )


def nameless_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised directory rows without a name."""
    return directory_normalized(spark, folder).where(F.col("name").isNull())


def ambiguous_directory_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Nameless directory rows on a domain shared by several rows (what cleaning drops)."""
    return ambiguous_rows(directory_normalized(spark, folder), "domain", "name")


def ambiguous_social_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Nameless social pages on a domain shared by several pages (kept by cleaning)."""
    return ambiguous_rows(social_normalized(spark, folder), "domain", "name")


def country_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Directory rows with a country code but no name, and the reverse, after the nameless
    rule and before the dot rule."""
    d = drop_ambiguous(directory_normalized(spark, folder), "domain", "name")
    return d.agg(
        count_if(F.col("country_code").isNotNull() & F.col("country_name").isNull()).alias("code_without_name"),
        count_if(F.col("country_name").isNotNull() & F.col("country_code").isNull()).alias("name_without_code"),
    )


def invalid_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, rows whose present domain has no dot, just before the dot rule."""
    d = drop_ambiguous(directory_normalized(spark, folder), "domain", "name").select("domain")
    s = social_normalized(spark, folder).select("domain")
    w = website_normalized(spark, folder).select(F.col("root_domain").alias("domain"))

    def dotless(df: DataFrame, source: str) -> DataFrame:
        c = F.col("domain")
        return df.agg(count_if(c.isNotNull() & ~c.contains(".")).alias("dotless")).select(F.lit(source).alias("source"), "dotless")

    return dotless(d, "directory").unionByName(dotless(s, "social")).unionByName(dotless(w, "website"))


def address_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Same-domain social-directory pairs whose social address equals the directory address
    or raw address, counted from per-(domain, address) counts without forming pairs."""
    return profile.agreeing_pairs(
        directory_cleaned(spark, folder), "domain", ["address", "raw_address"],
        social_cleaned(spark, folder), "domain", ["address"],
    )


def raw_address_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Same-domain social-directory pairs whose social address equals the raw address."""
    return profile.agreeing_pairs(
        directory_cleaned(spark, folder), "domain", ["raw_address"],
        social_cleaned(spark, folder), "domain", ["address"],
    )


def language_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned website profiles per language and main country."""
    return profile.cooccurrence(website_cleaned(spark, folder), ["language", "main_country"])


def tld_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned website profiles per top-level domain and main country."""
    return profile.cooccurrence(website_cleaned(spark, folder), ["tld", "main_country"])


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every normalised column of each source."""
    parts = [
        ("directory", directory_normalized(spark, folder)),
        ("social", social_normalized(spark, folder)),
        ("website", website_normalized(spark, folder)),
    ]
    out = None
    for source, df in parts:
        p = profile.column_profile(df).select(F.lit(source).alias("source"), "*")
        out = p if out is None else out.unionByName(p)
    return out


def domain_form_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, domain values by form: missing, dotless, www prefix, scheme, path."""
    parts = [
        ("directory", directory_normalized(spark, folder), "domain"),
        ("social", social_normalized(spark, folder), "domain"),
        ("website", website_normalized(spark, folder), "root_domain"),
    ]
    out = None
    for source, df, col in parts:
        p = df.agg(*profile.domain_forms(F.col(col))).select(F.lit(source).alias("source"), "*")
        out = p if out is None else out.unionByName(p)
    return out


def source_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each raw source carries every column the job reads."""
    src = _sources(spark, folder)
    return schema_report(
        spark,
        {
            "directory": (src.directory, [c for c, _ in C.DIRECTORY_SPEC]),
            "social": (src.social, [c for c, _ in C.SOCIAL_SPEC]),
            "website": (src.website, [c for c, _ in C.WEBSITE_SPEC]),
        },
    )


def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: rows read, kept by cleaning, removed, and removed per rule."""
    src = _sources(spark, folder)
    read = (
        src.directory.agg(F.count(F.lit(1)).alias("read")).select(F.lit("directory").alias("source"), "read")
        .unionByName(src.social.agg(F.count(F.lit(1)).alias("read")).select(F.lit("social").alias("source"), "read"))
        .unionByName(src.website.agg(F.count(F.lit(1)).alias("read")).select(F.lit("website").alias("source"), "read"))
    )
    q = C.quarantined(src).groupBy("source").agg(
        count_if(F.col("reason") == MISSING_KEY).alias("missing_domain"),
        count_if(F.col("reason") == NAMELESS_SHARED).alias("nameless_shared_domain"),
        count_if(F.col("reason") == INVALID_KEY).alias("invalid_domain"),
    )
    out = read.join(q, "source", "left").na.fill(0, ["missing_domain", "nameless_shared_domain", "invalid_domain"])
    removed = F.col("missing_domain") + F.col("nameless_shared_domain") + F.col("invalid_domain")
    return out.select(
        "source", F.col("read").cast("long"), (F.col("read") - removed).cast("long").alias("kept"),
        removed.cast("long").alias("removed"),
        F.col("missing_domain").cast("long"), F.col("nameless_shared_domain").cast("long"), F.col("invalid_domain").cast("long"),
    )


# ---------------------------------------------------------------- link diagnostics


def link_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Linked rows by which sources contributed to them."""
    linked = C.linked_sources(_sources(spark, folder))
    return linked.groupBy(C.link_type(linked).alias("link_type")).agg(weighted_count(COUNT).alias("rows"))


def field_provenance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each fused field, linked rows by the candidate column its value came from."""
    linked = C.linked_sources(_sources(spark, folder))
    return C.provenance(linked).groupBy("field", "winner").agg(weighted_count(COUNT).alias("rows")).where(F.col("rows") > 0)


SOCIAL_WEBSITE_FIELDS = (
    ("city", "s_city", "w_main_city"),
    ("phone", "s_phone", "w_phone"),
    ("country_name", "s_country_name", "w_main_country"),
    ("region_name", "s_region_name", "w_main_region"),
    ("name", "s_name", "w_site_name"),
)


def social_website_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Three-source rows whose social and website sides disagree on a field."""
    linked = C.linked_sources(_sources(spark, folder))
    full = linked.where(F.col("d_domain").isNotNull() & F.col("s_domain").isNotNull() & F.col("w_root_domain").isNotNull())
    cases = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(s).alias("social_value"), F.col(w).alias("website_value"))
        for f, s, w in SOCIAL_WEBSITE_FIELDS
    ])
    rows = full.select(F.col("d_domain").alias("domain"), F.explode(cases).alias("c"), COUNT).select(
        "domain", "c.field", "c.social_value", "c.website_value", COUNT
    )
    rows = rows.where(F.col("social_value").isNotNull() & F.col("website_value").isNotNull() & (F.col("social_value") != F.col("website_value")))
    return expand(rows, COUNT)


def unlinked_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, cleaned rows and rows that ended in a linked row alone."""
    c = C.collapsed_sources(_sources(spark, folder))
    linked = C.linked_rows(c)
    t = C.link_type(linked)
    alone = linked.agg(*[F.coalesce(F.sum(F.when(t == k, F.col(COUNT))), F.lit(0)).cast("long").alias(k) for k in ("D", "S", "W")])
    cleaned = (
        c.directory.agg(weighted_count("d_n").alias("cleaned")).select(F.lit("directory").alias("source"), F.lit("D").alias("k"), "cleaned")
        .unionByName(c.social.agg(weighted_count("s_n").alias("cleaned")).select(F.lit("social").alias("source"), F.lit("S").alias("k"), "cleaned"))
        .unionByName(c.website.agg(weighted_count("w_n").alias("cleaned")).select(F.lit("website").alias("source"), F.lit("W").alias("k"), "cleaned"))
    )
    a = alone.select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("alone")) for k in ("D", "S", "W")])).alias("a")).select("a.k", "a.alone")
    out = cleaned.join(a, "k")
    share = F.when(F.col("cleaned") > 0, F.lit(1.0) - F.col("alone") / F.col("cleaned"))
    return out.select("source", "cleaned", "alone", share.cast("double").alias("linked_share"))


def missed_social_website_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Domains with a social-only and a website-only linked row side by side."""
    linked = C.linked_rows(C.collapsed_sources(_sources(spark, folder)))
    t = C.link_type(linked)
    s = linked.where(t == "S").groupBy(F.col("s_domain").alias("domain")).agg(weighted_count(COUNT).alias("social_only"))
    w = linked.where(t == "W").groupBy(F.col("w_root_domain").alias("domain")).agg(weighted_count(COUNT).alias("website_only"))
    return s.join(w, "domain", "inner")


def phone_format_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Same-domain, same-name directory and social pairs whose phones differ only in layout.

    An equi-join on (domain, name, phone digits) finds exactly these pairs."""
    c = C.collapsed_sources(_sources(spark, folder))
    d = c.directory.where(F.col("d_name").isNotNull() & F.col("d_phone").isNotNull()).withColumn("_digits", digits_only("d_phone"))
    s = c.social.where(F.col("s_name").isNotNull() & F.col("s_phone").isNotNull()).withColumn("_digits", digits_only("s_phone"))
    pairs = d.alias("d").join(
        s.alias("s"),
        (F.col("d.d_domain") == F.col("s.s_domain")) & (F.col("d.d_name") == F.col("s.s_name")) & (F.col("d._digits") == F.col("s._digits")),
    ).where(F.col("d.d_phone") != F.col("s.s_phone"))
    rows = pairs.select(
        F.col("d_domain").alias("domain"), F.col("d_name").alias("name"), "d_phone", "s_phone",
        (F.col("d_n") * F.col("s_n")).alias(COUNT),
    )
    return expand(rows, COUNT)


# The fields each directory-social rule compares; a rule of two fields fails when both differ.
RULE_FIELDS = {
    "name": ("name",), "zip_code": ("zip_code",), "address": ("address",), "phone": ("phone",), "city": ("city",),
    "country": ("country_name", "country_code"), "region": ("region_name", "region_code"),
}


def _failing_pairs(c: C.Collapsed) -> DataFrame:
    """(rule, failing): same-domain pairs that fail each rule, counted without forming pairs.

    Pairs in which a rule's fields are all present and all differ are those with the fields present,
    less those that agree on some field (both fields count twice when they agree together). Each row is
    counted under (domain, values agreed on) for every such term, and the two sides' counts multiply."""
    terms = []
    for rule, fields in RULE_FIELDS.items():
        for agreed in [(), *[(f,) for f in fields], *([fields] if len(fields) > 1 else [])]:
            terms.append((rule, fields, agreed, (-1) ** len(agreed)))

    def counted(table: DataFrame, side: str) -> DataFrame:
        keys = [
            F.when(
                F.array_size(F.array_compact(F.array(*[F.col(f"{side}_{f}") for f in fields]))) == len(fields),
                F.struct(F.lit(i).alias("term"), F.array(*[F.col(f"{side}_{f}") for f in agreed]).cast("array<string>").alias("values")),
            )
            for i, (_, fields, agreed, _) in enumerate(terms)
        ]
        keyed = table.select(F.col(f"{side}_domain").alias("domain"), F.col(f"{side}_n").alias("n"), F.explode(F.array_compact(F.array(*keys))).alias("k"))
        return keyed.groupBy("domain", "k.term", "k.values").agg(F.sum("n").alias(f"{side}_rows"))

    pairs = counted(c.directory, "d").join(counted(c.social, "s"), ["domain", "term", "values"])
    sums = pairs.groupBy("term").agg(F.sum(F.col("d_rows") * F.col("s_rows")).alias("pairs"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(sign).alias("sign")) for rule, _, _, sign in terms])
    signed = sums.select(F.element_at(rules, F.col("term") + 1).alias("t"), "pairs")
    return signed.groupBy("t.rule").agg(F.sum(F.col("pairs") * F.col("t.sign")).alias("failing"))


def _pairs_failing_one_rule(c: C.Collapsed) -> DataFrame:
    """(rule, only_failing): pairs that link when the rule is left out, less those that link anyway."""
    rules = C.DIRECTORY_SOCIAL_RULES
    groups = {"country": "either:0", "region": "either:1"}
    found = link_pairs(c.directory, c.social, rules, "d_id", "s_id").select(F.lit(None).cast("string").alias("left_out"), "d_id", "s_id")
    for rule in RULE_FIELDS:
        relaxed = rules.without(groups.get(rule, f"d_{rule}"))
        found = found.unionByName(link_pairs(c.directory, c.social, relaxed, "d_id", "s_id").select(F.lit(rule).alias("left_out"), "d_id", "s_id"))
    rows = found.join(c.directory.select("d_id", "d_n"), "d_id").join(c.social.select("s_id", "s_n"), "s_id")
    sums = rows.groupBy("left_out").agg(F.sum(F.col("d_n") * F.col("s_n")).alias("pairs"))
    # Pairs that link by all rules are taken off every rule's count.
    concerned = F.when(F.col("left_out").isNull(), F.array(*map(F.lit, RULE_FIELDS))).otherwise(F.array("left_out"))
    signed = F.when(F.col("left_out").isNull(), -F.col("pairs")).otherwise(F.col("pairs"))
    return sums.select(F.explode(concerned).alias("rule"), signed.alias("pairs")).groupBy("rule").agg(F.sum("pairs").alias("only_failing"))


def link_rule_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """For same-domain directory-social pairs that did not link, how often each rule failed
    (failing) and how often it was the only failing rule (only_failing)."""
    c = C.collapsed_sources(_sources(spark, folder))
    out = _failing_pairs(c).where(F.col("failing") > 0).join(_pairs_failing_one_rule(c), "rule", "left")
    return out.select("rule", F.col("failing").cast("long"), F.coalesce("only_failing", F.lit(0)).cast("long").alias("only_failing"))


# ---------------------------------------------------------------- fused-table summaries


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each category element in the fused table."""
    m = _master(spark, folder)
    return m.select(F.explode("categories").alias("category"), COUNT).groupBy("category").agg(weighted_count(COUNT).alias("occurrences"))


def master_domain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Domains carrying more than one fused row, with their distinct names."""
    m = _master(spark, folder)
    return (
        m.groupBy("domain")
        .agg(weighted_count(COUNT).alias("rows"), F.countDistinct("name").cast("long").alias("distinct_names"))
        .where(F.col("rows") > 1)
    )


def country_code_name_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Fused rows per (country_code, country_name) combination."""
    m = _master(spark, folder)
    return m.groupBy("country_code", "country_name").agg(weighted_count(COUNT).alias("rows"))


def fused_field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How complete each column of the fused table is."""
    m = _master(spark, folder)
    filled = {c: F.coalesce(F.sum(F.when(F.col(c).isNotNull(), F.col(COUNT))), F.lit(0)).cast("long") for c in C.MASTER_COLUMNS}
    totals = m.agg(weighted_count(COUNT).alias("rows"), *[n.alias(c) for c, n in filled.items()])
    stats = totals.select("rows", F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("filled")) for c in filled])).alias("s")).select(
        "s.column", "rows", "s.filled"
    )
    return stats.select("column", "rows", "filled", F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).cast("double").alias("fill_rate"))


def master_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fused rows and distinct domains per country name."""
    m = _master(spark, folder)
    return m.groupBy("country_name").agg(weighted_count(COUNT).alias("rows"), F.countDistinct("domain").cast("long").alias("domains"))


# ---------------------------------------------------------------- approximate statistics


def approx_distinct_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct usable domains per source, from theta sketches."""
    parts = [
        ("directory", directory_cleaned(spark, folder), "domain"),
        ("social", social_cleaned(spark, folder), "domain"),
        ("website", website_cleaned(spark, folder), "root_domain"),
    ]
    out = None
    for source, df, col in parts:
        p = approx.approx_distinct(df, col).select(F.lit(source).alias("source"), "distinct_domains")
        out = p if out is None else out.unionByName(p)
    return out


def approx_heavy_domains(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Domains holding at least `min_share` of cleaned directory rows (the hot keys)."""
    return approx.heavy_keys(directory_cleaned(spark, folder).select("domain"), "domain", min_share)


def approx_block_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of rows per domain in the cleaned directory, for skew planning."""
    return approx.key_size_quantiles(directory_cleaned(spark, folder), "domain")
