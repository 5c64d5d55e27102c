"""Licences named in documents, recognised by their sentences.

Each normalised sentence is looked up among the sentences of licence texts, or, if
it says that something is licensed, released or the like, the name it gives is
looked up among licence names. The identifiers found, in the text's order, are
matched against licence rules, each an ordered sequence of identifiers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.license_rules import NAMES, RULES, SENTENCES, SHORTER

GIVEN = (
    r"\b(?:(?:re)?licensed?|licenses|released?|(?:re)?distributed?|published|available|provided|offered|shared|issued|covered|modify|copy|use)(?: [^ ]+){0,4}? (?:under|on)"
    r"|\bgoverned by|\bsubject to"
)
# What follows the name in a notice.
REST = r"the license|see .*|which .*|that .*|found in .*|with .*|for .*|in .*|as (?:found|described|specified|stated|given) .*|(?:at )?https? .*|and (?:is|are|may|can) .*"
NOTICE = rf"(?:{GIVEN}) (?:(?:the|an?|either|of|terms|conditions|and|following) ){{0,9}}(.{{1,250}}?)(?: (?:{REST}))?$"
DENIED = rf"\b(?:not|never|nor|cannot|longer|isn t|aren t|wasn t)(?: [^ ]+){{0,2}} (?:{GIVEN}) "
TELLING = r"\b(?:under|governed\sby|subject\sto|on\sthe\sterms|endorse|license\sv[^ ]*)\b"
ENDORSEMENT = r"^(?:neither )?the names? .{1,300} may (?:not )?be used to endorse or promote products derived from this software without"

# Replacements, in this order, that leave one line break within sentences and two or more between them.
_starts = (re.sub(" ", r"[^\\p{L}\\p{N}]+", " ".join(s.split()[:9])) for s in SENTENCES if len(s.split()) >= 9)
BREAKS = [
    (r"(?:\bspdx-license-identifier|\blicense)[ \t]*:+[ \t]*(?=[^\s])", "\n\nlicensed under "),
    (r"(?<=gpl[ v-]{0,3}[0-9.]{1,3})\+", " or later"),
    (r"\n[^\p{L}\p{N}\n]*(?:(?:dnl|rem) )?", "\n"),
    (r"(?<!\bv)[.!?:;][\"')]*\s+", "\n\n"),
    (r"\n((?:copyright (?:\(c\)|©|\d)|c\) ?\d|all rights reserved)[^\n]*)(?=\n)", "\n\n$1\n"),
    (rf"\n(?={'|'.join(sorted(set(_starts)))})", "\n\n"),
    (r"[^\p{L}\p{N}\n]+", " "),
    (r" ?\n ?", "\n"),
    (r"\b(not|never|nor|cannot|longer)\n(?!\n)", "$1 "),
]


def sentences_of(text: str | Column) -> Column:
    """The text's sentences in normal form, with the line breaks that stand in them.

    A sentence ends at a sentence mark, an empty line or a copyright line, and before
    a line on which a sentence of a licence text starts. Comment marks at line starts
    are left out, so that wrapped file headers read like other text.
    """
    out = F.replace(F.lower(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")))), F.lit("licence"), F.lit("license"))
    for pattern, replacement in BREAKS:
        out = F.regexp_replace(out, pattern, replacement)
    return F.transform(F.split(out, r"\n{2,}"), lambda s: F.trim(s))


def named_licenses(sentence: Column) -> Column:
    """Identifiers of the licences that a notice names, several where it offers a choice."""
    name = F.when(sentence.rlike(DENIED), "").otherwise(F.regexp_extract(sentence, NOTICE, 1))
    for pattern, short in SHORTER:
        name = F.regexp_replace(name, pattern, short)
    choices = F.flatten(F.transform(F.array(F.trim(name)), lambda n: F.when(n.isin(list(NAMES)), F.array(n)).otherwise(F.split(n, " (?:or|and) "))))
    return F.transform(F.filter(choices, lambda n: n.isin(list(NAMES))), lambda n: F.concat(F.replace(n, F.lit(" "), F.lit("-")), F.lit("-notice")))


def identifiers(sentences: Column) -> Column:
    """Identifiers of all known sentences, in order. Of an unknown one, single lines count as notices without a full stop."""
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    texts = list(SENTENCES)

    def look_up(s: Column) -> Column:
        return F.when(s.isin(texts), F.array(F.try_element_at(known, s))).when(s.rlike(ENDORSEMENT), F.array(F.lit("bsd-endorsement"))).otherwise(named_licenses(s))

    # Few sentences pass this test, so the costly ones hardly count.
    telling = F.filter(sentences, lambda s: F.translate(s, "\n", " ").isin(texts) | s.rlike(TELLING))
    # The whole sentence, and its lines for when that says nothing.
    views = F.transform(telling, lambda s: F.array(F.array(F.translate(s, "\n", " ")), F.split(s, "\n")))
    found = F.transform(views, lambda v: F.transform(v, lambda lines: F.flatten(F.transform(lines, look_up))))
    return F.flatten(F.transform(found, lambda f: F.when(F.size(f[0]) > 0, f[0]).otherwise(f[1])))


def match_rules(found: Column) -> Column:
    """Distinct licences whose rules the identifiers meet, in rule order."""
    rules = F.array(*(F.struct(F.lit("".join(f"|{i}|" for i in sequence)).alias("pattern"), F.lit(name).alias("name")) for sequence, name in RULES))
    start = F.struct(F.concat(F.lit("|"), F.array_join(found, "||"), F.lit("|")).alias("left"), F.array().cast("array<string>").alias("names"))

    def use(state: Column, rule: Column) -> Column:
        rest = F.struct(F.replace(state["left"], rule["pattern"], F.lit("")).alias("left"), F.array_append(state["names"], rule["name"]).alias("names"))
        return F.when(F.contains(state["left"], rule["pattern"]), rest).otherwise(state)

    matched = F.aggregate(rules, start, use, lambda state: F.array_distinct(state["names"]))
    return F.when(F.size(found) > 0, matched).otherwise(F.array().cast("array<string>"))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``licenses`` (distinct, in rule order) and ``sentences``, the identifiers found.

    Whole texts are read. Other sentences may stand between those of a rule. Null and
    empty texts have two empty arrays; repeated rows stay and other columns are ignored.
    """
    rows = docs.select(id_column, identifiers(sentences_of(text)).alias("sentences"))
    return rows.select(id_column, match_rules(F.col("sentences")).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
