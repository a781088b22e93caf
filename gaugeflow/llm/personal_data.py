"""Finding and masking personal data with patterns, checksums and context words.

A pattern proposes spans of each kind. A checksum or range test then confirms
or drops them (Luhn for cards, mod 97 for bank accounts). Each kind starts from
a prior score, which known words close to the span raise. Kinds that are plain
from their form alone pass without such words; a long hexadecimal string only
counts as a secret next to a word such as "token".

Everything here is a column expression, so the scan stays inside the JVM. The
patterns start only where a run of their characters starts, or where the last
match ended, and never step back into a run. That finds the same matches as the
plain pattern, in time linear in the text even for endless runs of one kind.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tables import packed, read_corpus

LEAST_SCORE = 0.5
CONTEXT_SCORE = 0.4
CONTEXT_CHARS = 40
NO_SPANS = "array<struct<start:int,stop:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def ip_parts(address: Column) -> Column:
    """Every part of a dotted address is at most 255, leading zeros aside."""
    return ~address.rlike(r"(^|\.)0*([1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)")


def luhn(card: Column) -> Column:
    """16 to 19 digits whose Luhn sum is right."""
    return F.length(digits(card)).between(16, 19) & F.call_function("luhn_check", digits(card))


def mod_97(account: Column) -> Column:
    """Letters count as 10 to 35, the first four characters go last, and the number leaves 1 by 97."""
    compact = F.regexp_replace(account, " ", "")
    moved = F.split(F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.length(compact).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)


# How long the account numbers of each country are, blanks aside.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers in groups of four, with or without blanks, that end where their country's numbers end."""

    def of_length(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    return f"(?<![A-Za-z0-9])(?:{'|'.join(of_length(*item) for item in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float
    context: str


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.6, "mail|contact|write"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ip_parts, 0.5, r"\bip\b|host|server|address"),
    # A run of under 16 digits can't be a card, wherever in it the search starts.
    Kind("card", r"(?:(?<![0-9])(?<![0-9][ -])|\G)[0-9](?:[ -]?[0-9]){15,}+", luhn, 0.6, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(8, 15), 0.5, "phone|tel|call|fax|mobile"),
    Kind("iban", account_pattern(), mod_97, 0.6, "iban|account|bank"),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,}+(?![A-Za-z0-9])", lambda v: F.lit(True), 0.2, "token|secret|key|password"),
)
# The kinds whose spans are defined by form alone; their priors suffice.
PLAIN_KINDS = KINDS[:4]


def located(text: Column, pattern: str, found: Column) -> Column:
    """The matches ``found`` of ``pattern`` with their places, in code points.

    The text between matches comes from splitting at the same pattern, so the
    lengths of both, added up, give each match's place.
    """
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        stop = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("value"))
    spans = F.aggregate(pairs, start, step, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(NO_SPANS))


def scored(text: Column, kind: Kind, span: Column) -> Column:
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    around = F.substr(text, begin + 1, span["stop"] - begin + CONTEXT_CHARS)
    return F.lit(kind.prior) + F.when(F.lower(around).rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Each row of ``docs`` packed as ``row``, with ``spans``: array of (kind, start, stop, score).

    Spans are ordered by kind as listed, then by start; ends are exclusive. A
    missing or empty text has none. Spans of different kinds may overlap.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    found = packed(docs, text.alias("text"), *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(k.name) for k in kinds])
    places = found.select("row", "text", *[located(F.col("text"), k.pattern, F.col(k.name)).alias(k.name) for k in kinds])

    def confirmed(kind: Kind) -> Column:
        sure = F.filter(kind.name, lambda s: kind.valid(s["value"]))
        spans = F.transform(
            sure,
            lambda s: F.struct(
                F.lit(kind.name).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), scored(F.col("text"), kind, s).alias("score")
            ),
        )
        return F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)

    return places.select("row", F.concat(*map(confirmed, kinds)).alias("spans"))


def mask_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every confirmed span of its ``text`` replaced by its kind, such as ``[EMAIL]``.

    Kinds are masked one after another, so what an earlier kind has covered is
    not looked at again. Texts without personal data, and missing ones, stay as
    they are; so does every other column, and ``n_chars`` follows the new text.
    """
    masked = packed(docs, docs["text"].alias("text"))
    for kind in kinds:
        found = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
        spans = masked.select("row", "text", found.alias("found"))
        spans = spans.select("row", "text", located(F.col("text"), kind.pattern, F.col("found")).alias("spans"))
        between = F.split("text", kind.pattern, -1)

        def covered(span: Column, *, kind: Kind = kind) -> Column:
            sure = kind.valid(span["value"]) & (scored(F.col("text"), kind, span) >= LEAST_SCORE)
            return F.when(sure, F.lit(f"[{kind.name.upper()}]")).otherwise(span["value"])

        pieces = F.zip_with(between, F.transform("spans", lambda s: covered(s)), lambda gap, span: F.concat(gap, F.coalesce(span, F.lit(""))))
        masked = spans.select("row", F.when(F.size("spans") > 0, F.array_join(pieces, "")).otherwise(F.col("text")).alias("text"))
    columns = {c.lower(): F.col(f"row.`{c}`").alias(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("row.n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return masked.select(*columns.values())


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:stop, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data in every document: counts by kind, all spans, and a digest of the plain kinds' spans."""
    found = find_personal_data(read_corpus(spark, base, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin([k.name for k in PLAIN_KINDS]))
    return found.select(
        "row.doc_id", *[kind_count(k.name).alias(f"n_{k.name}") for k in PLAIN_KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("highest_score"),
    )


def kind_count(name: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
