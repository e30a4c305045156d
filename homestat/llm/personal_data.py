"""Find personal data in text with patterns, checksums and context.

Patterns propose spans, validators confirm them (number ranges, digit counts,
the Luhn check for payment cards, mod 97 for bank accounts), and words just
before a span raise its score. Everything runs as built-in expressions.

Java's regular expressions give matches but no positions, so each text is
also split by the same pattern: the lengths of the pieces and matches add up
to the positions. Possessive quantifiers and look-behinds keep the patterns
linear on very long runs of letters or digits without changing what matches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.llm.tables import read_table


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: str  # SQL condition on a match ``hit``
    base_score: float
    context: str  # words that make this kind likelier when they stand just before the span
    hint: str  # pattern every text with a match contains; cheap to look for


DIGITS = "regexp_replace(hit, '[^0-9]', '')"
LUHN = f"""aggregate(sequence(1, length({DIGITS})), 0, (total, i) -> total + CASE WHEN i % 2 = 1
    THEN ascii(substr({DIGITS}, -i, 1)) - 48
    ELSE element_at(array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), ascii(substr({DIGITS}, -i, 1)) - 47) END) % 10 = 0"""
COMPACT = "replace(hit, ' ', '')"
MOD97 = f"""aggregate(split(concat(substr({COMPACT}, 5), substr({COMPACT}, 1, 4)), ''), 0, (rest, c) -> CASE
    WHEN c = '' THEN rest WHEN c BETWEEN '0' AND '9' THEN (rest * 10 + ascii(c) - 48) % 97
    ELSE (rest * 100 + ascii(c) - 55) % 97 END) = 1"""
BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9, "mail|contact|write to", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         f"hit RLIKE '^{BYTE}([.]{BYTE}){{3}}$'", 0.7, r"\\bip\\b|address|host|server", "[0-9][.][0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         f"length({DIGITS}) BETWEEN 16 AND 19 AND {LUHN}", 0.8, "card|visa|credit|payment", "[0-9][ -]?[0-9][ -]?[0-9]"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         f"length({DIGITS}) BETWEEN 8 AND 15", 0.7, "phone|tel|call|mobile|fax", "[+][0-9]"),
]
# Validated but easily mistaken: they count only when checksum or context gives enough score.
FURTHER_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         f"length({COMPACT}) BETWEEN 15 AND 34 AND {MOD97}", 0.8, "iban|account|bank", "[A-Z]{2}[0-9]{2}"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "true", 0.3, "ssn|social security", "[0-9]-[0-9]{2}-[0-9]"),
]
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5


def _hits(kind: Kind) -> Column:
    empty = F.array().cast("array<string>")
    present = F.col("text").contains(kind.hint) if kind.hint == "@" else F.col("text").rlike(kind.hint)
    return F.when(present, F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))).otherwise(empty)


def _spans(kind: Kind, hits: str) -> Column:
    """Confirmed spans of one kind in text order; positions in code points, end exclusive."""
    pattern = kind.pattern.replace("\\", "\\\\")
    none = "CAST(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"
    return F.expr(f"""
        CASE WHEN size({hits}) = 0 THEN {none} ELSE aggregate(
            zip_with({hits}, split(text, '{pattern}', -1), (hit, gap) -> struct(hit, gap)),
            struct(0 AS at, {none} AS found),
            (seen, x) -> struct(
                seen.at + length(x.gap) + coalesce(length(x.hit), 0) AS at,
                CASE WHEN x.hit IS NOT NULL AND element_at(transform(array(x.hit), hit -> {kind.valid}), 1)
                THEN concat(seen.found, array(struct('{kind.name}' AS kind, seen.at + length(x.gap) AS start,
                    seen.at + length(x.gap) + length(x.hit) AS end,
                    CAST({kind.base_score} + CASE WHEN lower(right(x.gap, {CONTEXT_CHARS})) RLIKE '{kind.context}'
                         THEN {CONTEXT_BONUS} ELSE 0 END AS double) AS score)))
                ELSE seen.found END AS found),
            seen -> seen.found) END""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, any other columns) with its personal data.

    Returns doc_id, ``base`` (e-mail addresses, IP addresses, payment cards
    and phone numbers that pass their checks) and ``further`` (bank accounts
    and social security numbers whose score reaches MIN_SCORE): arrays of
    kind, start, end and score, by kind and then position. NULL or empty
    text has none.
    """
    kinds = [*BASE_KINDS, *FURTHER_KINDS]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select("*", *[_hits(k).alias(f"{k.name}_hits") for k in kinds])
    found = found.select("doc_id", *[_spans(k, f"{k.name}_hits").alias(k.name) for k in kinds])
    return found.select(
        "doc_id", F.concat(*[k.name for k in BASE_KINDS]).alias("base"),
        F.filter(F.concat(*[k.name for k in FURTHER_KINDS]), lambda s: s["score"] >= MIN_SCORE).alias("further"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document with counts and positions of the personal data in it."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [F.expr(f"size(filter(base, s -> s.kind = '{k.name}'))").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS]
    listed = found.select("doc_id", *counts, _listed("base").alias("base"), _listed("further").alias("further"))
    return listed.select("doc_id", *[f"n_{k.name}" for k in BASE_KINDS], F.sha2("base", 256).alias("base_sha256"),
                         F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("further", F.lit(""))).alias("spans"))
