"""Find secrets in text: known formats by pattern, unknown ones by how random they look.

A long token of letters and digits is either written by people or drawn at random.
A battery of tests on each token asks for the probability that ordinary text gives
a token of that length which looks so random: how rarely characters repeat against
a uniform alphabet of the kinds of characters in it (chi-squared), and how often lower case, upper case and digits
take turns (runs).  A third test, on serial correlation, turns away counted-up or
patterned tokens.  Short tokens can't reach small probabilities, so length counts
by itself.  Over the whole corpus the Benjamini-Hochberg rule then picks the limit
that keeps the share of false finds low.

Everything is a built-in SQL function; the texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

# Kind, pattern, group that must have the least length, least length.  Of two
# spans with one start, the kind named first comes first.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
SYMBOLS = "+/-_"
ALPHABET = UPPER + LOWER + DIGITS + SYMBOLS
# Kinds of characters besides digits alone and hexadecimal, and how many characters each has.
ALPHABETS = (("^([a-z]+|[A-Z]+)$", 26.0), ("^([a-z2-7]+|[A-Z2-7]+)$", 32.0), ("^([a-z0-9]+|[A-Z0-9]+)$", 36.0), ("^[A-Za-z]+$", 52.0))

# Ordinary text: chance that two characters of a token are the same, and that
# neighbours differ in being lower case, upper case or digit.
TEXT_REPEATS, TEXT_TURNS = 0.065, 0.1
# Least probability that a random token must have in each test to pass as random.
RANDOM_LEVEL_Z = 3.3
SCALE, BINS = 20, 2000

_SPAN = "array<struct<start:int,end:int,value:string>>"


def _located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from left to right: code point ``start``, ``end`` (exclusive) and the ``value`` of ``group``."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), seen["spans"])
                        .otherwise(F.concat(seen["spans"], F.array(span))).alias("spans"))

    nothing = F.array().cast(_SPAN)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda seen: seen["spans"])).otherwise(nothing)


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, by a short approximation."""
    size = F.abs(z)
    tail = F.exp(-0.717 * size - 0.416 * size * size) / 2
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _alphabet_size(body: Column) -> Column:
    """How many characters a token was drawn from, by the kinds of characters in it."""
    plain = F.translate(body, SYMBOLS, "")
    size = F.when(plain.rlike("^[0-9]*$"), 10.0)
    for pattern, letters in ALPHABETS:
        size = size.when(plain.rlike(pattern), letters)
    return F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$") & body.rlike("[^0-9]"), 16.0).otherwise(
        size.otherwise(62.0) + F.when(plain == body, 0.0).otherwise(2.0))


def _surprise(token: Column) -> Column:
    """-log10 of the chance that ordinary text looks as random as ``token``; 0 for one that isn't random either."""
    body = F.rtrim(token, F.lit("="))
    n = F.length(body).cast("double")
    size = _alphabet_size(body)
    squares = F.aggregate(F.array(*[F.lit(c) for c in ALPHABET]), F.lit(0.0), lambda total, c: total + F.pow(
        F.length(body) - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    chi_squared_z = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1))
    pairs = n * (n - 1) / 2
    repeats_z = (TEXT_REPEATS * pairs - (squares - n) / 2 - 0.5) / F.sqrt(TEXT_REPEATS * pairs)

    kinds = F.translate(body, ALPHABET, "A" * 26 + "a" * 26 + "0" * 10 + "++++")
    turns = F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")) - 1
    turns_z = (turns - 0.5 - TEXT_TURNS * (n - 1)) / F.sqrt(TEXT_TURNS * (1 - TEXT_TURNS) * (n - 1))

    # Letters of one case take no turns, in text or drawn at random, so only their repeats count.
    both_z = F.when(turns == 0, repeats_z).otherwise((repeats_z + turns_z) / F.sqrt(F.lit(2.0)))

    codes = F.transform(F.split(body, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c) / n
    spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c * c) / n - mean * mean
    products = F.aggregate(F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: (a - mean) * (b - mean)),
                           F.lit(0.0), lambda total, p: total + F.coalesce(p, F.lit(0.0)))
    serial_z = F.when(spread > 0, F.abs(products / (n * spread)) * F.sqrt(n)).otherwise(99.0)

    random = (chi_squared_z < RANDOM_LEVEL_Z) & (serial_z < RANDOM_LEVEL_Z)
    return F.when(random, -F.log10(_upper_tail(both_z) + 1e-99)).otherwise(0.0)


def with_spans(documents: DataFrame) -> DataFrame:
    """Add ``_base``, spans of the known formats, and ``_tokens``, other long tokens with their ``surprise``.

    NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents
    for kind, pattern, group, _ in FORMATS:
        found = found.withColumn(f"_{kind}", _located(text, pattern, group))
    found = found.withColumn("_tokens", _located(text, TOKEN))

    def as_spans(place: int, kind: str, least: int) -> Column:
        kept = F.filter(F.col(f"_{kind}"), lambda s: F.length(s["value"]) >= least)
        return F.transform(kept, lambda s: F.struct(
            s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = F.array_sort(F.concat(*[as_spans(i, kind, least) for i, (kind, _, _, least) in enumerate(FORMATS)]))
    found = found.withColumn("_base", base).drop(*[f"_{kind}" for kind, *_ in FORMATS])
    other = F.filter("_tokens", lambda t: ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.withColumn("_tokens", other).withColumn("_tokens", F.transform("_tokens", lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(FORMATS)).alias("place"), t["end"].alias("end"),
        F.lit(RANDOM).alias("kind"), _surprise(t["value"]).alias("surprise"))))


def surprise_limit(found: DataFrame, false_share: float = 0.01) -> float:
    """The least ``surprise`` that a token must have so that at most ``false_share`` of the finds are false.

    The Benjamini-Hochberg rule over all tokens, on a grid of twentieths: the
    histogram has a fixed number of bins, however large the corpus.
    """
    each = found.select(F.explode("_tokens.surprise").alias("surprise"))
    bins = each.groupBy(F.least(F.floor(F.col("surprise") * SCALE), F.lit(BINS)).alias("bin")).agg(
        F.count(F.lit(1)).alias("tokens"))
    ranked = bins.withColumn("above", F.sum("tokens").over(Window.orderBy(F.desc("bin")))).withColumn(
        "all", F.sum("tokens").over(Window.partitionBy()))
    passing = F.pow(F.lit(10.0), -F.col("bin") / SCALE) * F.col("all") <= false_share * F.col("above")
    lowest = ranked.where(passing & (F.col("bin") > 0)).agg(F.min("bin")).first()[0]
    return float("inf") if lowest is None else lowest / SCALE


def _all_spans(limit: float) -> Column:
    added = F.filter("_tokens", lambda t: t["surprise"] >= F.lit(limit))
    return F.array_sort(F.concat("_base", F.transform(added, lambda t: F.struct(
        t["start"].alias("start"), t["place"].alias("place"), t["end"].alias("end"), t["kind"].alias("kind")))))


def find_secrets(documents: DataFrame, false_share: float = 0.01) -> DataFrame:
    """``doc_id``, ``base`` (spans of known formats) and ``spans`` (those and the random tokens) of every document.

    A span has ``start``, ``end`` (exclusive), both in code points, and ``kind``.
    A NULL or empty text has no spans.  Repeated rows each give a row.
    """
    checkpoint_root(documents.sparkSession)
    found = with_spans(documents.select("doc_id", "text")).drop("text").checkpoint()
    return found.select("doc_id", F.col("_base").alias("base"), _all_spans(surprise_limit(found, false_share)).alias("spans"))


def redact_secrets(documents: DataFrame, false_share: float = 0.01, mask: str = "[secret]") -> DataFrame:
    """The documents with ``mask`` in place of every secret; touching or overlapping spans give one mask.

    All rows and columns stay; ``n_chars``, where it exists, follows the new text.
    """
    checkpoint_root(documents.sparkSession)
    limit = surprise_limit(with_spans(documents.select("text")).select("_tokens").checkpoint(), false_share)

    def merge(seen: Column, span: Column) -> Column:
        last = F.element_at(seen, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return F.when((F.size(seen) > 0) & (span["start"] <= F.get(seen, F.size(seen) - 1)["end"]),
                      F.concat(F.slice(seen, F.lit(1), F.size(seen) - 1), F.array(grown))).otherwise(
                          F.concat(seen, F.array(own)))

    found = with_spans(documents).withColumn("_spans", _all_spans(limit)).drop("_base", "_tokens")
    found = found.withColumn("_cuts", F.aggregate(
        "_spans", F.array().cast("array<struct<start:int,end:int>>"), merge))
    before = F.transform("_cuts", lambda cut, i: F.concat(
        F.substring("text", F.when(i == 0, 0).otherwise(F.get("_cuts", i - 1)["end"]) + 1,
                    cut["start"] - F.when(i == 0, 0).otherwise(F.get("_cuts", i - 1)["end"])), F.lit(mask)))
    rest = F.substring("text", F.element_at("_cuts", -1)["end"] + 1, F.length("text"))
    found = found.withColumn("text", F.when(F.size("_cuts") > 0, F.concat(F.array_join(before, ""), rest)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.size("_cuts") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*documents.columns)


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, a digest of their places, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in FORMATS],
                        F.sha2(_written("base"), 256).alias("base_sha256"), _written("spans").alias("spans"))
