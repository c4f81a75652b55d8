"""The company preset: one company table from directory listings, social pages and website
profiles that describe the same local businesses.

Stages
  normalise  project each source onto the columns used, trimmed and (mostly) lower-cased;
  clean      drop rows without a usable domain, and nameless directory rows on a domain
             shared by several listings;
  collapse   fold exact copies into one row with a copy count and a content id;
  link       directory-social pairs on domain with null-tolerant field rules, then the
             directory-social result against website profiles, anchored on the directory
             side (or, optionally, on the directory value falling back to the social one);
  fuse       each field takes the first present candidate by source priority, and the
             category list is merged;
  expand     copy counts become rows again for row-level outputs; aggregates weight by
             the counts instead.

Collapsing pays only on domains that very many rows share. `linked_sources` links the rows of all other
domains as they are, so that their long texts are moved once, to the task of their domain.

Links are many-to-many and keep duplicates: the linked rows are exactly those of a full
outer join of directory and social rows on the rules, followed by a full outer join of that
result with website rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfuse.functions.arrays import append_missing, clean_values, split_values
from recordfuse.operators.clean import clean_keyed, quarantine
from recordfuse.operators.fuse import survive, winner
from recordfuse.operators.link import LinkRules, link_pairs
from recordfuse.operators.multiplicity import collapse, content_id, expand
from recordfuse.operators.normalize import FOLD, TRIM, normalize, prefixed
from recordfuse.session import materialize
from recordfuse.sources.files import read_table

# Source table names.
DIRECTORY = "directory_listings"
SOCIAL = "social_pages"
WEBSITE = "website_profiles"

# Columns each source is projected onto, in output order, with their normalisation rule.
DIRECTORY_SPEC = (
    ("address", FOLD), ("category", FOLD), ("city", FOLD), ("country_code", FOLD),
    ("country_name", FOLD), ("name", TRIM), ("phone", TRIM), ("phone_country_code", TRIM),
    ("raw_address", FOLD), ("raw_phone", TRIM), ("region_code", FOLD), ("region_name", FOLD),
    ("text", TRIM), ("zip_code", FOLD), ("domain", FOLD),
)
SOCIAL_SPEC = (
    ("domain", FOLD), ("address", FOLD), ("categories", FOLD), ("city", FOLD),
    ("country_code", FOLD), ("country_name", FOLD), ("description", TRIM), ("email", FOLD),
    ("link", FOLD), ("name", TRIM), ("page_type", FOLD), ("phone", TRIM),
    ("phone_country_code", TRIM), ("region_code", FOLD), ("region_name", FOLD), ("zip_code", FOLD),
)
WEBSITE_SPEC = (
    ("root_domain", FOLD), ("domain_suffix", FOLD), ("language", FOLD), ("legal_name", TRIM),
    ("main_city", FOLD), ("main_country", FOLD), ("main_region", FOLD), ("phone", TRIM),
    ("site_name", TRIM), ("tld", FOLD), ("s_category", FOLD),
)

D_COLS = tuple("d_" + c for c, _ in DIRECTORY_SPEC)
S_COLS = tuple("s_" + c for c, _ in SOCIAL_SPEC)
W_COLS = tuple("w_" + c for c, _ in WEBSITE_SPEC)

# Directory-social rules: equal domain; name, zip code, address, phone and city each
# compatible; country by name or code, and region by name or code.
DIRECTORY_SOCIAL_RULES = LinkRules(
    key=("d_domain", "s_domain"),
    fields=(
        ("d_name", "s_name"),
        ("d_zip_code", "s_zip_code"),
        ("d_address", "s_address"),
        ("d_phone", "s_phone"),
        ("d_city", "s_city"),
    ),
    either=(
        (("d_country_name", "s_country_name"), ("d_country_code", "s_country_code")),
        (("d_region_name", "s_region_name"), ("d_region_code", "s_region_code")),
    ),
)

# Website rules against the anchor values of a directory-social row (`a_*`): equal domain;
# city, phone, country and region compatible; name compatible with the site or legal name.
WEBSITE_RULES = LinkRules(
    key=("a_domain", "w_root_domain"),
    fields=(
        ("a_city", "w_main_city"),
        ("a_phone", "w_phone"),
        ("a_country_name", "w_main_country"),
        ("a_region_name", "w_main_region"),
    ),
    either=((("a_name", "w_site_name"), ("a_name", "w_legal_name")),),
)
ANCHOR_FIELDS = ("domain", "city", "phone", "country_name", "region_name", "name")

# Survivorship: output column and its candidates, highest priority first.
FUSED_FIELDS = (
    ("phone_country_code", ("s_phone_country_code",)),
    ("description", ("s_description", "d_text")),
    ("zip_code", ("d_zip_code", "s_zip_code")),
    ("region_code", ("d_region_code", "s_region_code")),
    ("region_name", ("d_region_name", "w_main_region", "s_region_name")),
    ("city", ("d_city", "w_main_city", "s_city")),
    ("country_code", ("d_country_code", "s_country_code")),
    ("country_name", ("d_country_name", "w_main_country", "s_country_name")),
    ("address", ("d_address", "s_address", "d_raw_address")),
    ("domain", ("d_domain", "w_root_domain", "s_domain")),
    ("phone", ("d_phone", "w_phone", "s_phone", "d_raw_phone")),
    ("name", ("d_name", "w_site_name", "s_name", "w_legal_name")),
)
SCALAR_COLUMNS = tuple(out for out, _ in FUSED_FIELDS)
MASTER_COLUMNS = SCALAR_COLUMNS + ("categories",)

COUNT = "_n"

# Rows of one source that a domain may have for all its rows to be compared with each other in one task.
DIRECT_ROWS = 100


@dataclass(frozen=True)
class CompanyOptions:
    """Opt-in corrections; the defaults reproduce the original job's semantics.

    blanks_as_null: values empty after trimming become NULL in every source column.
    strict_either: either-or rules pass only when some pair is equal or none is comparable.
    website_anchor_fallback: compare websites with the directory value or, when missing,
        the social value (social-only rows may then link to websites).
    clean_categories: a missing social list counts as empty; elements are trimmed,
        de-duplicated and empty ones dropped.
    """

    blanks_as_null: bool = False
    strict_either: bool = False
    website_anchor_fallback: bool = False
    clean_categories: bool = False


DEFAULT = CompanyOptions()


@dataclass
class Sources:
    """The three raw sources."""

    directory: DataFrame
    social: DataFrame
    website: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls(read_table(spark, folder, DIRECTORY), read_table(spark, folder, SOCIAL), read_table(spark, folder, WEBSITE))


# ---------------------------------------------------------------- normalise and clean


def normalized_directory(raw: DataFrame, opts: CompanyOptions = DEFAULT) -> DataFrame:
    return normalize(raw, DIRECTORY_SPEC, opts.blanks_as_null)


def normalized_social(raw: DataFrame, opts: CompanyOptions = DEFAULT) -> DataFrame:
    return normalize(raw, SOCIAL_SPEC, opts.blanks_as_null)


def normalized_website(raw: DataFrame, opts: CompanyOptions = DEFAULT) -> DataFrame:
    return normalize(raw, WEBSITE_SPEC, opts.blanks_as_null)


def cleaned_directory(normalized: DataFrame, count_col: str | None = None) -> DataFrame:
    """Directory rows with a dotted domain, without nameless rows on shared domains."""
    return clean_keyed(normalized, "domain", "name", count_col)


def cleaned_social(normalized: DataFrame) -> DataFrame:
    return clean_keyed(normalized, "domain")


def cleaned_website(normalized: DataFrame) -> DataFrame:
    return clean_keyed(normalized, "root_domain")


def quarantined(sources: Sources, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """Every normalised row that cleaning removes, as (source, reason, domain, name)."""
    d = quarantine(normalized_directory(sources.directory, opts), "domain", "name")
    s = quarantine(normalized_social(sources.social, opts), "domain", None, "name")
    w = quarantine(normalized_website(sources.website, opts), "root_domain", None, "site_name")
    return (
        d.select(F.lit("directory").alias("source"), "*")
        .unionByName(s.select(F.lit("social").alias("source"), "*"))
        .unionByName(w.select(F.lit("website").alias("source"), "*"))
    )


# ---------------------------------------------------------------- collapse


@dataclass
class Collapsed:
    """Cleaned sources as distinct prefixed rows with content ids and copy counts:
    directory (d_*, d_id, d_n), social (s_*, s_id, s_n), website (w_*, w_id, w_n)."""

    directory: DataFrame
    social: DataFrame
    website: DataFrame


def cleaned_sources(sources: Sources, opts: CompanyOptions = DEFAULT) -> Sources:
    """The cleaned rows of the three sources with prefixed columns (d_*, s_*, w_*)."""
    return Sources(
        prefixed(cleaned_directory(normalized_directory(sources.directory, opts)), "d_"),
        prefixed(cleaned_social(normalized_social(sources.social, opts)), "s_"),
        prefixed(cleaned_website(normalized_website(sources.website, opts)), "w_"),
    )


def collapsed_sources(sources: Sources, opts: CompanyOptions = DEFAULT) -> Collapsed:
    return _collapsed(cleaned_sources(sources, opts))


def _collapsed(cleaned: Sources) -> Collapsed:
    d = collapse(cleaned.directory, "d_id", "d_n")
    s = collapse(cleaned.social, "s_id", "s_n")
    w = collapse(cleaned.website, "w_id", "w_n")
    # One stage table holds all three sides, tagged, so their independent aggregations run
    # as one job; each side reads back only its own columns.
    d_cols, s_cols, w_cols = d.columns, s.columns, w.columns
    stage = materialize(
        d.select(F.lit("d").alias("_side"), *d_cols)
        .unionByName(s.select(F.lit("s").alias("_side"), *s_cols), allowMissingColumns=True)
        .unionByName(w.select(F.lit("w").alias("_side"), *w_cols), allowMissingColumns=True)
    )
    return Collapsed(
        stage.where(F.col("_side") == "d").select(*d_cols),
        stage.where(F.col("_side") == "s").select(*s_cols),
        stage.where(F.col("_side") == "w").select(*w_cols),
    )


# ---------------------------------------------------------------- link


def record_key(side: str) -> F.Column:
    """The content id of a side's record ('d', 's' or 'w') as text; NULL for an absent record."""
    content = F.col(f"{side}_id")
    return F.concat(F.lit(f"{side}:"), F.hex(content.getField("a")), F.lit(":"), F.hex(content.getField("b")))


def directory_social_rules(opts: CompanyOptions = DEFAULT) -> LinkRules:
    return replace(DIRECTORY_SOCIAL_RULES, strict_either=opts.strict_either)


def website_rules(opts: CompanyOptions = DEFAULT) -> LinkRules:
    return replace(WEBSITE_RULES, strict_either=opts.strict_either)


def _unmatched(table: DataFrame, id_col: str, pairs: DataFrame) -> DataFrame:
    """Rows of `table` whose id occurs in no pair. Matched ids are de-duplicated first (a
    partial aggregate), so a hot id costs one row in the anti join."""
    matched = pairs.select(id_col).distinct()
    return table.join(matched, id_col, "left_anti")


def directory_social_pairs(c: Collapsed, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """(d_id, s_id) of every linked directory-social pair."""
    return link_pairs(c.directory, c.social, directory_social_rules(opts), "d_id", "s_id")


def directory_social_ids(c: Collapsed, opts: CompanyOptions = DEFAULT, pairs: DataFrame | None = None) -> DataFrame:
    """Ids of the directory-social full outer link: linked pairs, then directory rows and
    social rows that link to nothing (the other id NULL)."""
    if pairs is None:
        pairs = materialize(directory_social_pairs(c, opts))
    null_id = F.lit(None).cast(c.directory.schema["d_id"].dataType)
    d_alone = _unmatched(c.directory.select("d_id"), "d_id", pairs).select("d_id", null_id.alias("s_id"))
    s_alone = _unmatched(c.social.select("s_id"), "s_id", pairs).select(null_id.alias("d_id"), "s_id")
    return pairs.unionByName(d_alone).unionByName(s_alone)


def _attach(ids: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """Attach a side's columns to linked ids; rows without that side get NULLs. Linked ids
    may repeat a hot id many times; adaptive execution splits those partitions. Rows without the
    side are dealt by the id of another one, so that they don't meet in one task."""
    others = [c for c in ("d_id", "s_id", "w_id") if c in ids.columns and c != id_col]
    same = F.col(id_col).isNotNull() & (F.coalesce(id_col, *others) == F.col("_id"))
    return ids.join(table.withColumnRenamed(id_col, "_id"), same, "left").drop("_id")


def attach_sides(ids: DataFrame, c: Collapsed) -> DataFrame:
    """Linked rows of (d_id, s_id, w_id): the sides' columns and `_n`, the number of output rows that
    the combination stands for. The widest side comes last, so that its texts are moved once."""
    rows = _attach(_attach(_attach(ids, c.website, "w_id"), c.social, "s_id"), c.directory, "d_id")
    n = F.coalesce(F.col("d_n"), F.lit(1)) * F.coalesce(F.col("s_n"), F.lit(1)) * F.coalesce(F.col("w_n"), F.lit(1))
    return rows.withColumn(COUNT, n.cast("long"))


def directory_social_rows(c: Collapsed, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """Directory-social linked rows: d_*, s_*, d_id, s_id and the copy count `_n`."""
    rows = _attach(_attach(directory_social_ids(c, opts), c.social, "s_id"), c.directory, "d_id")
    return rows.withColumn(COUNT, F.coalesce(F.col("d_n"), F.lit(1)) * F.coalesce(F.col("s_n"), F.lit(1)))


def _anchor(opts: CompanyOptions):
    for f_ in ANCHOR_FIELDS:
        d = F.col("d_" + f_)
        yield (F.coalesce(d, F.col("s_" + f_)) if opts.website_anchor_fallback else d).alias("a_" + f_)


def source_pairs(c: Collapsed, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """(d_id, s_id, w_id) of every directory record linked to a social record (w_id NULL) or,
    by its own values, to a website (s_id NULL)."""
    null_id = F.lit(None).cast(c.directory.schema["d_id"].dataType)
    anchored = c.directory.select("d_id", *[F.col("d_" + f_).alias("a_" + f_) for f_ in ANCHOR_FIELDS])
    websites = link_pairs(anchored, c.website, website_rules(opts), "d_id", "w_id")
    return directory_social_pairs(c, opts).select("d_id", "s_id", null_id.alias("w_id")).unionByName(
        websites.select("d_id", null_id.alias("s_id"), "w_id")
    )


def linked_ids(c: Collapsed, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """(d_id, s_id, w_id) of the three-source linked rows, one per distinct combination of records
    (NULL for an absent side)."""
    if opts.website_anchor_fallback:
        return _linked_ids_by_pair(c, opts)
    # Websites are compared with directory values only, so a directory-social row links to
    # exactly the websites its directory row links to: directory-website pairs are found
    # once per distinct directory row and combined with the directory-social ids.
    null_id = F.lit(None).cast(c.directory.schema["d_id"].dataType)
    pairs = materialize(source_pairs(c, opts))
    ds_pairs = pairs.where(F.col("s_id").isNotNull()).select("d_id", "s_id")
    dw = pairs.where(F.col("w_id").isNotNull()).select("d_id", "w_id")
    ds = directory_social_ids(c, opts, ds_pairs)
    with_d = ds.where(F.col("d_id").isNotNull()).join(dw, "d_id", "left")
    s_only = ds.where(F.col("d_id").isNull()).select("d_id", "s_id", null_id.alias("w_id"))
    w_alone = _unmatched(c.website.select("w_id"), "w_id", dw).select(null_id.alias("d_id"), null_id.alias("s_id"), "w_id")
    return with_d.select("d_id", "s_id", "w_id").unionByName(s_only).unionByName(w_alone)


def _linked_ids_by_pair(c: Collapsed, opts: CompanyOptions) -> DataFrame:
    """Linked ids when websites are compared with values of the whole directory-social row
    (the directory value, else the social one): each distinct directory-social row is
    linked to websites."""
    null_id = F.lit(None).cast(c.directory.schema["d_id"].dataType)
    ds = directory_social_rows(c, opts).select("d_id", "s_id", content_id(["d_id", "s_id"]).alias("l_id"), *_anchor(opts))
    ds = materialize(ds)
    pairs = materialize(link_pairs(ds, c.website, website_rules(opts), "l_id", "w_id"))
    with_w = ds.select("d_id", "s_id", "l_id").join(pairs, "l_id", "left").select("d_id", "s_id", "w_id")
    w_alone = _unmatched(c.website.select("w_id"), "w_id", pairs).select(null_id.alias("d_id"), null_id.alias("s_id"), "w_id")
    return with_w.unionByName(w_alone)


def linked_rows(c: Collapsed, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """Three-source linked rows, one per distinct combination: d_*, s_*, w_* (NULL for an
    absent side), the sides' ids and `_n`, the number of output rows the combination
    stands for."""
    return attach_sides(linked_ids(c, opts), c).select(*D_COLS, *S_COLS, *W_COLS, "d_id", "s_id", "w_id", COUNT)


def _busy_domains(cleaned: Sources) -> DataFrame:
    """The domains that more than DIRECT_ROWS rows of one source share."""
    keys = {"d": cleaned.directory.select("d_domain"), "s": cleaned.social.select("s_domain"), "w": cleaned.website.select("w_root_domain")}
    rows = None
    for side, key in keys.items():
        own = key.toDF("domain").select("domain", F.lit(side).alias("side"))
        rows = own if rows is None else rows.unionByName(own)
    counts = rows.groupBy("domain").agg(*[F.count_if(F.col("side") == side).alias(side) for side in keys])
    return counts.where(F.greatest(*keys) > DIRECT_ROWS).select("domain")


def _on_directory(rules: LinkRules) -> LinkRules:
    """Website rules on the directory's own columns. Joins on the same column find their rows in place."""

    def own(pair: tuple[str, str]) -> tuple[str, str]:
        return "d_" + pair[0].removeprefix("a_"), pair[1]

    return replace(rules, key=own(rules.key), fields=tuple(map(own, rules.fields)), either=tuple(tuple(map(own, g)) for g in rules.either))


def _linked_directly(cleaned: Sources, opts: CompanyOptions) -> DataFrame:
    """Linked rows of cleaned sources without busy domains, by joins on the domain that test the rules."""
    d, s, w = cleaned.directory, cleaned.social, cleaned.website
    social, website = directory_social_rules(opts).condition(), website_rules(opts)
    if opts.website_anchor_fallback:
        return d.join(s, social, "full").select("*", *_anchor(opts)).join(w, website.condition(), "full")
    # Only the directory's values are compared with websites, which may therefore be joined first.
    website = _on_directory(website)
    compared = {a for a, _ in (website.key, *website.fields, *[pair for group in website.either for pair in group])}
    w_alone = w.join(d.select(*sorted(compared)), website.condition(), "left_anti")
    return d.join(w, website.condition(), "left").join(s, social, "full").unionByName(w_alone, allowMissingColumns=True)


def linked_sources(sources: Sources, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """Three-source linked rows of raw sources, with the columns of `linked_rows`. Copies are counted
    together on busy domains only; elsewhere each stays a row of its own."""
    cleaned = cleaned_sources(sources, opts)
    busy = materialize(_busy_domains(cleaned))

    def part(how: str) -> Sources:
        return Sources(
            cleaned.directory.join(busy, F.col("d_domain") == F.col("domain"), how),
            cleaned.social.join(busy, F.col("s_domain") == F.col("domain"), how),
            cleaned.website.join(busy, F.col("w_root_domain") == F.col("domain"), how),
        )

    sides = {"d": (D_COLS, "d_domain"), "s": (S_COLS, "s_domain"), "w": (W_COLS, "w_root_domain")}
    ids = [F.when(F.col(key).isNotNull(), content_id(columns)).alias(f"{side}_id") for side, (columns, key) in sides.items()]
    direct = _linked_directly(part("left_anti"), opts).select(*D_COLS, *S_COLS, *W_COLS, *ids, F.lit(1).cast("long").alias(COUNT))
    return direct if busy.isEmpty() else direct.unionByName(linked_rows(_collapsed(part("left_semi")), opts))


# ---------------------------------------------------------------- fuse


def categories(opts: CompanyOptions = DEFAULT):
    """The merged category list of a linked row."""
    base = split_values(F.col("s_categories"), "|")
    if opts.clean_categories:
        merged = clean_values(base)
        for item in ("d_category", "w_s_category"):
            v = F.trim(F.col(item))
            merged = F.when(v.isNull() | (v == "") | F.array_contains(merged, v), merged).otherwise(
                F.array_append(merged, v)
            )
        return merged
    return append_missing(append_missing(base, F.col("d_category")), F.col("w_s_category"))


def fused(linked: DataFrame, opts: CompanyOptions = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fuse linked rows (keeping `_n` and `extra` columns): twelve survived fields and the category list."""
    return linked.select(*survive(FUSED_FIELDS), categories(opts).alias("categories"), COUNT, *extra).where(
        F.col("domain").isNotNull()
    )


def provenance(linked: DataFrame) -> DataFrame:
    """Per linked row and fused field, which candidate column won (as 'side.column')."""
    cols = [
        F.struct(F.lit(out).alias("field"), winner(cands, [c.replace("_", ".", 1) for c in cands]).alias("winner"))
        for out, cands in FUSED_FIELDS
    ]
    return linked.select(F.explode(F.array(*cols)).alias("p"), COUNT).select("p.field", "p.winner", COUNT)


# ---------------------------------------------------------------- whole jobs


def company_master_weighted(sources: Sources, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """The fused table with copy counts `_n`; equal rows may still occur several times."""
    return fused(linked_sources(sources, opts), opts)


def company_master(sources: Sources, opts: CompanyOptions = DEFAULT) -> DataFrame:
    """The fused company table, one row per linked row."""
    return expand(company_master_weighted(sources, opts), COUNT)


def link_type(linked: DataFrame):
    """'D', 'S', 'W', 'D+S', 'D+W', 'S+W' or 'D+S+W' from which sides are present."""
    parts = [
        F.when(F.col("d_domain").isNotNull(), F.lit("D")),
        F.when(F.col("s_domain").isNotNull(), F.lit("S")),
        F.when(F.col("w_root_domain").isNotNull(), F.lit("W")),
    ]
    return F.concat_ws("+", *parts)
