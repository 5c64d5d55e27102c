"""Personal data in texts, and the words that give it away.

E-mail and network addresses, payment card numbers and phone numbers have forms that
patterns find. A name or a nickname has none, yet it may reveal an address as surely
as the address itself. How much a word reveals is measured on the whole corpus: a word
that stands near one address in several different passages, and hardly anywhere else,
discloses it. Such words are generalised to their initial if the initial discloses
nothing, and removed otherwise.

All steps are SQL functions and joins. Null texts count as empty and hold nothing;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.plans.staging import Stager

# Possessive quantifiers and the look-behinds keep the search linear in the text's length
# without changing what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}  # a match holds this, which is faster to look for
KINDS = [*PATTERNS, "term"]
CODE = "\ue000"  # a private-use character that starts the code of a personal value
WORD = r"\p{L}\p{N}"
BLOCK = 256
SPANS = "array<struct<start: bigint, kind: int, end: bigint>>"


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a value of that kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def find_spans(rows: DataFrame, text: str, kind: str, pattern: Column, name: str) -> DataFrame:
    """``rows`` with the spans of all matches of ``pattern`` in column ``name``: start, number of the kind, end.

    Positions count code points. Lengths are added up in blocks, so that a text with very
    many matches doesn't copy its list of spans once a match.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.when(F.contains(text, F.lit(NEEDS.get(kind, ""))) & (F.size(found) > 0), F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value")))
    rows = rows.withColumn(name, parts)
    numbers = F.sequence(F.lit(0), F.expr(f"(size({name}) - 1) div {BLOCK}"))
    rows = rows.withColumn(name, F.transform(numbers, lambda k: F.slice(name, k * BLOCK + 1, BLOCK)))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["before"])
        end = start + F.coalesce(F.char_length(part["value"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        valid = part["value"].isNotNull() & holds(kind, part["value"])
        return F.struct(end.alias("at"), F.when(valid, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def block(done: Column, parts: Column) -> Column:
        inside = F.aggregate(parts, F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("spans")), step)
        return F.struct(inside["at"].alias("at"), F.concat(done["spans"], F.array(inside["spans"])).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
    spans = F.flatten(F.aggregate(name, start, block)["spans"])
    return rows.withColumn(name, F.coalesce(spans, F.array().cast(SPANS)))


def replace_values(rows: DataFrame, text: str, new: Callable[[str, Column], Column]) -> DataFrame:
    """``rows`` with every personal value in ``text`` replaced by ``new(kind, value)``, e-mail addresses first."""

    def put(kind: str) -> Callable[[Column], Column]:
        return lambda part: F.concat(part["before"], F.when(part["value"].isNull(), "").when(holds(kind, part["value"]), new(kind, part["value"])).otherwise(part["value"]))

    for kind, pattern in PATTERNS.items():
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        rows = rows.withColumn(text, F.when(F.contains(text, F.lit(NEEDS[kind])), F.array_join(F.transform(parts, put(kind)), "")).otherwise(F.col(text)))
    return rows


def code(kind: str, value: Column) -> Column:
    """A single word of letters that stands for a personal value, however it is written."""
    plain = F.lower(value) if kind in ("email", "ip") else F.regexp_replace(value, "[^0-9]", "")
    return F.concat(F.lit(f" {CODE}{kind}"), F.translate(F.hex(plain), "0123456789", "GHIJKLMNOP"), F.lit(" "))


def passages(texts: DataFrame, reach: int) -> DataFrame:
    """``value`` (a code), ``term`` and ``passage`` for every word within ``reach`` words of a personal value."""
    some = texts.where(F.regexp_like("text", F.lit("@|[0-9][ .-]?[0-9]"))).select(F.translate("text", CODE, " ").alias("text"))
    # No condition on the coded text: Spark would move it below the replacements and repeat them.
    tokens = replace_values(some, "text", code).select(F.split("text", f"[^{WORD}{CODE}]+").alias("tokens"))

    def around(token: Column, k: Column) -> Column:
        near = F.slice("tokens", F.greatest(k + 1 - reach, F.lit(1)), 2 * reach + 1)
        # Copies of a passage are one piece of evidence: the words next to the value tell passages apart.
        closest = F.xxhash64(F.slice("tokens", F.greatest(k - 1, F.lit(1)), 5))
        return F.when(F.startswith(token, F.lit(CODE)), F.struct(token.alias("value"), closest.alias("passage"), F.array_distinct(near).alias("terms")))

    found = tokens.select(F.explode(F.filter(F.transform("tokens", around), lambda m: m.isNotNull())).alias("m"))
    return found.select("m.value", "m.passage", F.explode("m.terms").alias("term")).where("term != ''")


def disclosing_terms(docs: DataFrame, stage: Stager, text: str = "text", reach: int = 8, least_passages: int = 3, most_bits_left: float = 1.0, least_bits_told: float = 6.0) -> DataFrame:
    """``term`` and ``remove`` for every word that discloses a personal value.

    A word discloses a value if it stands within ``reach`` words of it in at least
    ``least_passages`` different passages, if its documents leave at most
    ``most_bits_left`` bits of doubt about the value (1: at least every second one has
    the value near the word), and if it tells at least ``least_bits_told`` bits more
    than the value's own frequency does, so that the words around a widely published
    address stay. ``remove`` says that the word's initial would disclose the value too.
    """
    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    near = passages(texts, reach).groupBy("value", "term", "passage").count()
    near = near.groupBy("value", "term").agg(F.sum("count").alias("together"), F.count("*").alias("passages"))
    near = stage("near", near.where(F.col("passages") >= least_passages))
    # A value is near itself, which counts its own passages.
    values = near.where("term = value").select("value", F.col("together").alias("mentions"))
    near = near.where(~F.startswith("term", F.lit(CODE))).withColumn("initial", F.left("term", F.lit(1)))

    # Only the candidates' documents are counted one by one, all other words by their initial.
    spoken = texts.select(F.explode(F.array_distinct(F.split("text", f"[^{WORD}]+"))).alias("word")).where("word != ''")
    candidates = stage("candidates", near.select("term").distinct())
    counts = spoken.join(candidates, spoken["word"] == candidates["term"], "left").groupBy(F.left("word", F.lit(1)).alias("initial"), "term").count()
    counts = stage("counts", counts)
    documents = counts.where("term IS NOT NULL").select("term", F.col("count").alias("documents"))
    initials = counts.groupBy("initial").agg(F.sum("count").alias("initial_documents"))
    initials_near = near.groupBy("value", "initial").agg(F.sum("together").alias("initial_together"))

    judged = near.join(values, "value").join(documents, "term").join(initials, "initial").join(initials_near, ["value", "initial"])
    left = F.log2(F.greatest(F.col("documents") / F.col("together"), F.lit(1.0)))
    told = math.log2(max(docs.count(), 1)) - F.log2(F.col("mentions").cast("double")) - left
    initial_left = F.log2(F.col("initial_documents") / F.col("initial_together"))
    found = judged.where((left <= most_bits_left) & (told >= least_bits_told))
    return stage("terms", found.groupBy("term").agg(F.max(initial_left <= most_bits_left).alias("remove")))


def sanitise(docs: DataFrame, text: str = "text", **limits: float) -> DataFrame:
    """``docs`` with ``spans`` and ``sanitised``; columns of these names are replaced.

    ``spans`` lists personal values and disclosing words as (start, kind, end), in order
    of start and then of KINDS, in code points with the end left out; ``kind`` is the
    number in KINDS. In ``sanitised``, values give way to their kind in brackets, words to
    their initial or to ``[removed]``. ``limits`` are those of ``disclosing_terms``.
    """
    stage = Stager(docs.sparkSession)
    terms = disclosing_terms(docs, stage, text, **limits)
    kept = [c for c in docs.columns if c not in ("spans", "sanitised")]
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(text, F.lit("")).alias("text"))

    # Which of the words a text has depends on the text alone, so copies share one row.
    spoken = rows.select(F.md5("text").alias("key"), F.explode(F.array_distinct(F.split("text", f"[^{WORD}]+"))).alias("term"))
    telling = spoken.join(terms, "term").groupBy("key").agg(F.collect_set("term").alias("words"), F.collect_set(F.when(F.col("remove"), F.col("term"))).alias("removed"))
    telling = stage("telling", telling)
    rows = rows.withColumn("key", F.md5("text")).join(telling, "key", "left").drop("key")

    def any_of(words: str) -> Column:
        return F.concat(F.lit(f"(?<![{WORD}])(?=(?:"), F.array_join(words, "|"), F.lit(f")(?![{WORD}]))([{WORD}])[{WORD}]*+"))

    for kind, pattern in PATTERNS.items():
        rows = find_spans(rows, "text", kind, F.lit(pattern), kind)
    rows = find_spans(rows.withColumn("pattern", F.when(F.size("words") > 0, any_of("words"))), "text", "term", F.col("pattern"), "term")
    rows = rows.withColumn("spans", F.array_sort(F.concat(*KINDS))).withColumn("sanitised", F.col("text"))

    rows = rows.withColumn("sanitised", F.when(F.size("removed") > 0, F.regexp_replace("sanitised", any_of("removed"), F.lit("[removed]"))).otherwise(F.col("sanitised")))
    rows = rows.withColumn("sanitised", F.when(F.size("words") > 0, F.regexp_replace("sanitised", F.col("pattern"), F.lit("$1."))).otherwise(F.col("sanitised")))
    rows = replace_values(rows, "sanitised", lambda kind, value: F.lit(f"[{kind}]"))
    return rows.select("row.*", "spans", "sanitised")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many personal values of each kind every document holds, and where they and disclosing words stand."""
    found = sanitise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    base = written(F.filter("spans", lambda s: s["kind"] < len(PATTERNS)))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
