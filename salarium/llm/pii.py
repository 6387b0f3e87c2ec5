"""Personal data in texts: patterns propose, checksums confirm, context words adjust the score.

Everything runs on Spark's own expressions. For each kind a regular expression
proposes spans. A validator then drops what cannot be real: number ranges for IP
addresses, Luhn for payment cards, mod-97 for IBANs. What is left gets a score
that rises when a telling word ("card", "phone", "IBAN") stands nearby.

E-mail addresses, IP addresses, cards and phone numbers are kept once valid;
their score only ranks them. The looser kinds (bank accounts as IBANs, social
security numbers) are kept from a score of ``MIN_SCORE``, so that a bare
``123-45-6789`` counts only next to a word such as "SSN".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table

#: Code points before and after a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


#: Countries by the length of their IBANs, as registered.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBANS = "|".join(
    rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, names in IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    `needs` is a plain string or pattern that every match contains; texts
    without it skip the search.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    always: bool = True


# Quantifiers are possessive where nothing could be gained by giving characters back:
# the matches are the same, and long runs cost neither stack nor repeated scans.
# An address can only begin where a run of its characters begins or the last match ended.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.9,
        r"(?i)mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        0.6,
        r"(?i)\bip\b|address|host|server|login",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", 0.8, r"(?i)card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", 0.6, r"(?i)phone|tel|call|mobile|fax"),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])",
        "",
        0.7,
        r"(?i)iban|account|bank|transfer",
        always=False,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "-",
        0.2,
        r"(?i)\bssn\b|social security|tax id",
        always=False,
    ),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def addend(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + addend(i))
    return total % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """Whether an IBAN (capitals and digits, no spaces) leaves 1 when divided by 97.

    The first four characters go to the end and letters count as 10 to 35.
    """
    turned = F.concat(F.substring(iban, 5, 64), F.substring(iban, 1, 4))

    def value(c: Column) -> Column:
        return F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)

    rest = F.aggregate(
        F.split(turned, ""),
        F.lit(0),
        lambda s, c: F.when(c == "", s).otherwise(
            (s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97
        ),
    )
    return rest == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    if kind == "iban":
        return mod97_valid(F.replace(value, F.lit(" "), F.lit("")))
    if kind == "ssn":
        return ~value.rlike("^(?:000|666|9..)|-00-|-0000$")
    return F.lit(True)


def _placed(kind: str, matches: Column, between: Column) -> Column:
    """Valid matches with their offsets, from the texts between all matches: array<struct<value,start>>.

    Others are only counted along, as a text may hold very many numbers.
    """
    empty = F.expr("struct(0 AS at, cast(array() AS array<struct<value:string,start:int>>) AS found)")
    step = F.arrays_zip(matches.alias("m"), F.slice(between, F.lit(1), F.size(matches)).alias("b"))

    def add(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["b"])
        more = F.concat(s["found"], F.array(F.struct(x["m"].alias("value"), start.alias("start"))))
        return F.struct(
            (start + F.length(x["m"])).alias("at"),
            F.when(_valid(kind, x["m"]), more).otherwise(s["found"]).alias("found"),
        )

    return F.aggregate(step, empty, add, lambda s: s["found"])


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add `into`: the spans of personal data in `text`, ordered by kind, then start.

    A span is ``struct<kind, start, end, score>``; offsets count code points and
    the end is exclusive. Spans of one kind never overlap, those of different
    kinds may. A null or empty text has no spans. All columns of `docs` are
    kept; one already named `into` is replaced.
    """
    raw = {k.name: f"__{into}_{k.name}" for k in KINDS}
    source = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns(
        {
            raw[k.name]: F.when(
                F.contains(source, F.lit(k.needs)), F.regexp_extract_all(source, F.lit(k.pattern), F.lit(0))
            )
            for k in KINDS
        }
    )

    def spans(kind: Kind) -> Column:
        matches = F.col(raw[kind.name])
        placed = _placed(kind.name, matches, F.split(source, kind.pattern, -1))

        def scored(x: Column) -> Column:
            start, end = x["start"], x["start"] + F.length(x["value"])
            first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
            near = F.concat(
                F.substring(source, first + 1, start - first), F.lit(" "), F.substring(source, end + 1, F.lit(CONTEXT_CHARS))
            )
            score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(
                F.lit(kind.name).alias("kind"),
                start.alias("start"),
                end.alias("end"),
                F.least(score, F.lit(1.0)).alias("score"),
            )

        kept = F.transform(placed, scored)
        if not kind.always:
            kept = F.filter(kept, lambda s: s["score"] >= MIN_SCORE)
        return F.when(F.size(matches) > 0, kept).otherwise(F.array().cast(SPAN_TYPE))

    return found.withColumn(into, F.concat(*[spans(k) for k in KINDS])).drop(*raw.values())


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span of personal data in `text` by its kind in brackets, as in ``[EMAIL]``.

    Where spans overlap, the one that starts first covers the others. Texts
    without personal data, null ones included, stay as they are.
    """
    spans = F.array_sort(F.transform("__pii", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.expr("struct(0 AS at, cast(array() AS array<string>) AS parts)")

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(gap, mark))).otherwise(state["parts"]).alias("parts"),
        )

    clean = F.aggregate(
        spans,
        start,
        step,
        lambda s: F.concat(
            F.array_join(s["parts"], ""), F.substring(F.col(text), s["at"] + 1, F.length(F.col(text)))
        ),
    )
    found = find_personal_data(docs, text, "__pii")
    return found.withColumn(text, F.when(F.size("__pii") > 0, clean).otherwise(F.col(text))).drop("__pii")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the certain spans, and all spans."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    certain = [k.name for k in KINDS if k.always]

    def count(kind: str) -> Column:
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *map(count, certain),
        F.sha2(span_list(F.filter("pii", lambda s: s["kind"].isin(certain))), 256).alias("base_sha256"),
        span_list(F.col("pii")).alias("spans"),
    )
