"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is built-in column expressions. Spark returns the matches of a pattern but not their
places, so these are recovered from the text between the matches: a match starts where all earlier
pieces and matches end. Patterns use possessive quantifiers and start only where a run of their
first character class starts, which keeps them linear on long runs without changing what they match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "iban"]
FINDINGS = "array<struct<kind:string,start:int,end:int,score:double>>"

# Countries by the number of characters of their IBANs.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_COUNTRIES.items())

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
}
# A cheap condition that every text with a valid match meets.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){12}",
    "phone": r"\+[0-9]",
    "iban": r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]",
}
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.6, "phone": 0.5, "iban": 0.8}
# Words near a span that speak for its kind, and words that speak against it.
FOR = {
    "email": "mail|contact|write to|reach",
    "ip": "address|host|server|client|login|ip",
    "card": "card|credit|debit|visa|master|amex|pay",
    "phone": "phone|call|tel|mobile|fax|contact|whatsapp",
    "iban": "iban|bank|account|transfer",
}
AGAINST = {
    "email": "example|noreply",
    "ip": "version|release|build|section",
    "card": "order|invoice|serial|tracking|isbn",
    "phone": "order|serial|version",
    "iban": "serial|part number",
}
CONTEXT_CHARS = 40
CONTEXT_SHIFT = 0.2
_CHUNK = 256


def _with(values: dict[str, Column], body: Callable[[Column], Column]) -> Column:
    """``body`` over a struct of ``values``, each evaluated once however often it is used."""
    return F.transform(F.array(F.struct(*(v.alias(k) for k, v in values.items()))), body)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _sums_before(lengths: Column) -> Column:
    """For every element the sum of those before it; by chunks, so that long arrays stay cheap."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _CHUNK).cast("int")), lambda c: _sum(F.slice(lengths, c * _CHUNK + 1, _CHUNK)))
    return _with(
        {"lengths": lengths, "chunks": chunks},
        lambda v: F.transform(
            v["lengths"],
            lambda _, i: _sum(F.slice(v["chunks"], 1, F.floor(i / _CHUNK).cast("int")))
            + _sum(F.slice(v["lengths"], F.floor(i / _CHUNK).cast("int") * _CHUNK + 1, i % _CHUNK)),
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """From the right, every second digit counts double, less 9 if that exceeds 9; the sum ends in 0."""

    def total(v):
        def add(a, i):
            digit = F.ascii(F.substr(v["digits"], F.length(v["digits"]) - i, F.lit(1))) - 48
            twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
            return a + F.when(i % 2 == 1, twice).otherwise(digit)

        return F.aggregate(F.sequence(F.lit(0), F.length(v["digits"]) - 1), F.lit(0), add)

    return _with({"digits": _digits(value)}, total) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    """With the first four characters last and letters as 10 to 35, the number leaves 1 modulo 97."""

    def rest(v):
        def add(a, i):
            code = F.ascii(F.substr(v["text"], i, F.lit(1)))
            return F.when(code < 65, (a * 10 + code - 48) % 97).otherwise((a * 100 + code - 55) % 97)

        return F.aggregate(F.sequence(F.lit(1), F.length(v["text"])), F.lit(0), add)

    plain = F.regexp_replace(value, " ", "")
    return _with({"text": F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))}, rest) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "iban":
        return _passes_mod_97(value)
    return F.lit(True)


def _score(kind: str, text: Column, start: Column, end: Column) -> Column:
    before = F.substr(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
    near = F.lower(F.concat(before, F.lit(" "), F.substr(text, end + 1, F.lit(CONTEXT_CHARS))))
    shift = F.when(near.rlike(rf"\b(?:{FOR[kind]})"), CONTEXT_SHIFT).otherwise(0.0) - F.when(
        near.rlike(rf"\b(?:{AGAINST[kind]})"), CONTEXT_SHIFT
    ).otherwise(0.0)
    return F.round(F.lit(BASE_SCORE[kind]) + shift, 2)


def spans_of(kind: str, text: Column) -> Column:
    """Confirmed spans of one kind, in order of their start, as an array like ``FINDINGS``."""
    pattern = F.lit(PATTERNS[kind])

    def place(v):
        starts = _with(
            {"pieces": _sums_before(F.transform(v["pieces"], F.length)), "matches": _sums_before(F.transform(v["matches"], F.length)), "v": v},
            lambda w: F.transform(
                w["v"]["matches"],
                lambda m, i: F.struct(m.alias("value"), (w["pieces"][i + 1] + w["matches"][i]).alias("start")),
            ),
        )
        confirmed = F.filter(starts, lambda s: _valid(kind, s["value"]))
        return F.transform(
            confirmed,
            lambda s: F.struct(
                F.lit(kind).alias("kind"),
                s["start"].cast("int").alias("start"),
                (s["start"] + F.length(s["value"])).cast("int").alias("end"),
                _score(kind, v["text"], s["start"], s["start"] + F.length(s["value"])).alias("score"),
            ),
        )

    found = _with({"text": text, "pieces": F.split(text, PATTERNS[kind], -1), "matches": F.regexp_extract_all(text, pattern, F.lit(0))}, place)
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(FINDINGS))


def find_personal_data(docs: DataFrame, text_col: str = "text", out: str = "personal_data") -> DataFrame:
    """``docs`` with an array of ``(kind, start, end, score)`` in characters, by kind and then start.

    Every row and column is kept, except that a column already named ``out`` is replaced. A null
    text counts as an empty one and gives an empty array.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.withColumn(out, F.concat(*(spans_of(kind, text).cast(FINDINGS) for kind in KINDS)))
