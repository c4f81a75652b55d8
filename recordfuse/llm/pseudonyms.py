"""Pseudonyms for personal data in texts, made by keyed permutations of their own format.

Card numbers (by check digit), phone numbers, social security numbers, IPv4 addresses (by range) and
dates (by calendar) are replaced by another value of the same form. A Feistel network permutes all
values of a form under a secret key, so equal values get equal pseudonyms in every document and
different ones stay apart. E-mail addresses and secrets have no such form; a keyed tag stands for them.
Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.llm.columns import free_name

ROUNDS = 10
#: Dates from 1700 to 2099 are 400 Gregorian years, which are 189 x 773 days.
FIRST_DATE, DATE_HALVES, YEARS = "1700-01-01", (189, 773), 400
#: Pairs of different months, the smaller one first.
_MONTHS = [(a, b) for b in range(1, 13) for a in range(1, b)]
#: Turns within which a date surely meets another with a day above 12: three in five dates have one.
_TURNS = 100

# What each kind looks like in a text. Numbers stand alone: no digit or letter touches them.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,}"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]|\.\d)"
# National numbers with spaces: 555 123 4567, 06 12 34 56 78, 020 7946 0958, 612 345 678, 612 34 56 78, 91 123 45 67.
# With a currency or unit beside them, they are amounts.
_UNIT = r"(?! ?(?:[€$£¥%]|(?:EUR|USD|GBP|[Ee]uros?|[Dd]ollars?|d[oó]lares|pesos|km|kg|m²)(?!\w)))"
NATIONAL = r"(?<![\w+.,-])(?<!\d )(?<![€$£¥] ?)(?:(?:1 )?\d{3} \d{3}[ -]\d{4}|0[1-9](?:[ .-]\d\d){4}|0[1-9]\d{1,3} \d{3,4}[ -]?\d{3,4}|[6-9]\d\d(?: \d{3}){2}|[6-9]\d\d(?: \d\d){3}|[89]\d \d{3} \d\d \d\d)(?![\w-]| \d|[.,]\d)" + _UNIT
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?\d{3,4}[ .-]\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-])|(?<![\w+])\+(?=(?:\d[ .-]?){8,15}(?![ .-]?\d))\d{1,3}(?:[ .-]?\d{1,4}){2,6}(?!\w)|" + NATIONAL
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![\w/-]|\.\d)"
SECRET = r"\bAKIA[0-9A-Z]{16}\b|\b(?:[Pp]assword|[Pp]asswd|[Ss]ecret|[Tt]oken|[Aa]pi[_-]?[Kk]ey)\s{0,3}[=:]\s{0,3}[\"']?[\w+/=-]{8,}"
_KINDS = {"email": EMAIL, "secret": SECRET, "date": DATE, "social": SOCIAL, "address": ADDRESS, "card": CARD, "phone": PHONE}
_NUMBERS = "|".join(f"(?:{p})" for p in (DATE, SOCIAL, ADDRESS, CARD, PHONE))
#: All kinds; the two tests in front let most positions of a text fail at once.
PERSONAL = rf"(?<!\w)(?:(?:{EMAIL})|(?:{SECRET})|(?=[\d+(])(?:{_NUMBERS}))"


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2^48 that depends on the key and all parts."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 12), 16, 10).cast("long")


def feistel(left: Column, right: Column, a: Column, b: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of the pairs (left, right) with 0 <= left < a and 0 <= right < b, as a struct
    (l, r). Each round adds to one half a keyed function of the other."""
    pair = lambda l, r: F.struct(l.cast("long").alias("l"), r.cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, pair((s.l + _keyed(key, kind, i, s.r)) % a, s.r)).otherwise(pair(s.l, (s.r + _keyed(key, kind, i, s.l)) % b))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair(left, right), turn)


def _let(value: Column, then) -> Column:
    """`then(value)` with `value` computed once."""
    return F.transform(F.array(value), then)[0]


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (1 to 18)."""
    n = F.length(digits)
    half = F.ceil(n / 2).cast("int")
    left, right = F.substr(digits, F.lit(1), half), F.substr(digits, half + 1)
    a, b = (F.pow(F.lit(10), x).cast("long") for x in (half, n - half))
    turned = feistel(left.cast("long"), F.coalesce(F.nullif(right, F.lit("")), F.lit("0")).cast("long"), a, b, key, F.concat(F.lit(kind), n))
    return _let(turned, lambda t: F.concat(F.lpad(t.l.cast("string"), half, "0"), F.when(n > half, F.lpad(t.r.cast("string"), n - half, "0")).otherwise("")))


def _refill(found: Column, digits: Column) -> Column:
    """`found` with its digits replaced, in order, by `digits`."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(s: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(s.out, F.when(digit, F.substr(digits, s.at, F.lit(1))).otherwise(c)).alias("out"), (s.at + digit.cast("int")).alias("at"))

    return _let(digits, lambda _: F.aggregate(F.split(found, ""), start, put, lambda s: s.out))


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    whole = _let(body, lambda p: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda c: F.concat(p, c.cast("string"))), lambda x: F.call_function("luhn_check", x))[0])
    return F.when(F.call_function("luhn_check", digits), _let(whole, lambda w: _refill(found, w))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    kept = F.greatest(F.length(digits) - 9, F.lit(0))  # country code or 0, so that both forms of a number stay linked
    own = permuted_digits(F.substr(digits, kept + 1), key, "phone")
    return _let(F.concat(F.substr(digits, F.lit(1), kept), own), lambda w: _refill(found, w))


def _social(digits: Column, key: str) -> Column:
    """Another valid number: the permutation is repeated until it gives one, which keeps it a permutation."""
    valid = lambda d: d.rlike("^(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}$")

    def turn(s: Column, _: Column) -> Column:
        return F.when(s.done, s).otherwise(_let(permuted_digits(s.digits, key, "social"), lambda d: F.struct(d.alias("digits"), valid(d).alias("done"))))

    start = F.struct(digits.alias("digits"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), start, turn, lambda s: s.digits)


def _address(found: Column, key: str) -> Column:
    part = [F.split(found, r"\.")[i].cast("int") for i in range(4)]
    side = F.lit(65536)
    turned = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], side, side, key, F.lit("address"))
    dotted = _let(turned, lambda t: F.concat_ws(".", *[x.cast("string") for h in (t.l, t.r) for x in (F.shiftright(h, 8), h % 256)]))
    return F.when(F.greatest(*part) <= 255, dotted).otherwise(found)


def _late_day(day: Column, key: str) -> Column:
    """Another date with a day above 12 for one, both as days since FIRST_DATE."""
    a, b = DATE_HALVES

    def turn(s: Column, _: Column) -> Column:
        turned = _let(feistel(F.floor(s.day / b), s.day % b, F.lit(a), F.lit(b), key, F.lit("date")), lambda t: (t.l * b + t.r).cast("int"))
        late = lambda d: F.dayofmonth(F.date_add(F.lit(FIRST_DATE).cast("date"), d)) > 12
        return F.when(s.done, s).otherwise(_let(turned, lambda d: F.struct(d.alias("day"), late(d).alias("done"))))

    start = F.struct(day.cast("int").alias("day"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), start, turn, lambda s: s.day)


def _early_day(year: Column, month: Column, day: Column, key: str) -> Column:
    """Another (y, m, d) with a day up to 12 for one. Exchanging month and day exchanges them in the result,
    so it doesn't matter which of them a text names first."""
    low, high = F.least(month, day), F.greatest(month, day)
    years, first = F.lit(YEARS), int(FIRST_DATE[:4])
    dated = lambda y, m, d: F.struct((y + first).cast("int").alias("y"), m.cast("int").alias("m"), d.cast("int").alias("d"))
    same = _let(feistel(year - first, month - 1, years, F.lit(12), key, F.lit("same")), lambda t: dated(t.l, t.r + 1, t.r + 1))
    place = F.floor((high - 1) * (high - 2) / 2) + low - 1
    pick = lambda side, t: F.element_at(F.lit([p[side] for p in _MONTHS]), (t.r + 1).cast("int"))
    apart = _let(
        feistel(year - first, place, years, F.lit(len(_MONTHS)), key, F.lit("apart")),
        lambda t: F.when(month < day, dated(t.l, pick(0, t), pick(1, t))).otherwise(dated(t.l, pick(1, t), pick(0, t))),
    )
    return F.when(month == day, same).otherwise(apart)


def _date(found: Column, key: str) -> Column:
    """A date in the form of `found`. With slashes the month comes first, or the day if it can't be a month."""
    number = lambda i: F.split(found, "[-./]")[i].cast("int")
    iso, dotted = found.contains("-"), found.contains(".")
    day_first = dotted | (~iso & (number(1) <= 12) & (number(0) > 12))
    year = F.when(iso, number(0)).otherwise(number(2))
    month = F.when(iso | day_first, number(1)).otherwise(number(0))
    day = F.when(iso, number(2)).when(day_first, number(0)).otherwise(number(1))
    valid = F.try_to_timestamp(F.format_string("%04d-%02d-%02d", year, month, day), F.lit("yyyy-MM-dd")).cast("date")
    since = F.datediff(valid, F.lit(FIRST_DATE).cast("date"))

    late = _let(F.date_add(F.lit(FIRST_DATE).cast("date"), _late_day(since, key)), lambda d: F.struct(F.year(d).alias("y"), F.month(d).alias("m"), F.dayofmonth(d).alias("d")))
    new = F.when(day > 12, late).otherwise(_early_day(year, month, day, key))

    def written(t: Column) -> Column:
        two = lambda x: F.when(F.length(found) == 10, F.lpad(x.cast("string"), 2, "0")).otherwise(x.cast("string"))
        y, m, d = t.y.cast("string"), two(t.m), two(t.d)
        return F.when(iso, F.concat_ws("-", y, m, d)).when(dotted, F.concat_ws(".", d, m, y)).when(day_first, F.concat_ws("/", d, m, y)).otherwise(F.concat_ws("/", m, d, y))

    return F.when(since.between(0, DATE_HALVES[0] * DATE_HALVES[1] - 1), _let(new, written)).otherwise(found)


def _tag(value: Column, key: str, kind: str) -> Column:
    return F.concat(F.lit(f"[{kind} "), F.lpad(F.lower(F.conv(_keyed(key, F.lit(kind), value).cast("string"), 10, 16)), 12, "0"), F.lit("]"))


def _secret(found: Column, key: str) -> Column:
    name = F.regexp_extract(found, r"^[^=:]*[=:]\s*[\"']?", 0)
    return F.concat(name, _tag(F.substr(found, F.length(name) + 1), key, "secret"))


def pseudonym(found: Column, key: str) -> Column:
    """What replaces one match of PERSONAL; the match itself if its value isn't valid."""
    whole = lambda kind: found.rlike(f"^(?:{_KINDS[kind]})$")
    return (
        F.when(whole("email"), _tag(F.lower(found), key, "email"))
        .when(whole("secret"), _secret(found, key))
        .when(whole("date"), _date(found, key))
        .when(whole("social"), _let(_social(F.regexp_replace(found, r"\D", ""), key), lambda w: _refill(found, w)))
        .when(whole("address"), _address(found, key))
        .when(whole("card"), _card(found, key))
        .otherwise(_phone(found, key))
    )


def pseudonymize(documents: DataFrame, key: str, text: str = "text", count: str = "n_pseudonyms") -> DataFrame:
    """`documents` with personal data in `text` replaced and the number of replacements in `count`.

    The secret `key` decides the pseudonyms; keep it out of logs that others read, since query plans show
    it. A null text stays null with 0 replacements, a column named `count` is replaced, and rows are
    handled one by one, whatever they hold otherwise.
    """
    old = [c for c in documents.columns if c != count]
    parts, made = (free_name([*documents.columns, count], name) for name in ("found", "new"))
    found = documents.select(*old, F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)).alias(parts))
    new = found.withColumn(made, F.when(F.size(parts) > 0, F.transform(parts, lambda m: pseudonym(m, key))))
    between = F.split(text, PERSONAL, -1)
    joined = F.array_join(F.zip_with(between, made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(parts, made, lambda a, b: a != b), lambda x: x))
    return new.select(
        *[F.when(F.size(parts) > 0, joined).otherwise(F.col(text)).alias(text) if c == text else F.col(c) for c in old],
        F.when(F.size(parts) > 0, changed).otherwise(0).alias(count),
    )
