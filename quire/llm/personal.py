"""Personal data: patterns propose spans, checksums confirm them, context scores them.

Everything is a column expression over the text, so a scan of the corpus needs
neither a shuffle nor user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.columns import bind, find_spans, text_of
from quire.sources.tables import read_table

# The patterns never give back what they have read (`++`, `*+`), which keeps long runs of
# digits or letters linear.  A run is entered at its start or where the last match ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Countries by the length of their account codes, so that a code ends where it should and not in the next word.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "GW LY MZ PT ST CV AO", 26: "IR IS TR", 27: "BI CF CG CM DJ DZ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = r"\b(?=[A-Z]{2}[0-9]{2})(?:%s)\b" % "|".join(
    rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}+" for length, codes in IBAN_COUNTRIES.items())
LOCAL_PHONE = r"(?<![+0-9().-])\(?0[0-9]{2,4}\)?[ /-][0-9][0-9 -]{4,9}[0-9](?![0-9])"

#: Words near a span that speak for its kind.
CONTEXT = {
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "local_phone": r"phone|call|tel|fax|mobile|telefon|téléphone|llame",
}
#: How many code points before a span count as near.
REACH = 40
#: Extra kinds need this score: a checksum gives 0.8, the pattern alone 0.3, context adds 0.4.
MIN_SCORE = 0.6

KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("iban", "local_phone")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True when the digit string passes the Luhn checksum."""
    def weigh(i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int")
        doubled = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(i % 2 == 0, doubled).otherwise(d)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, i: sum_ + weigh(i))
    return total % 10 == 0


def mod97(code: Column) -> Column:
    """True when an account code passes its check: rearranged, with letters as 10 to 35, it leaves 1 modulo 97."""
    bare = F.regexp_replace(code, " ", "")
    turned = F.concat(F.substring(bare, 5, 1 << 20), F.substring(bare, 1, 4))

    def fold(rest: Column, i: Column) -> Column:
        c = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(c < 58, (rest * 10 + c - 48) % 97).otherwise((rest * 100 + c - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), fold) == 1


def _is_ip(s: Column) -> Column:
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
    # `0*+` may have read the last zero, so an empty rest is a part that equals 0.
    return s["found"].rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(s: Column) -> Column:
    digits = _digits(s["found"])
    return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False)


def _is_phone(s: Column) -> Column:
    return F.length(_digits(s["found"])).between(9, 15)


def _score(kind: str, text: Column, s: Column) -> Column:
    sure = F.when(mod97(s["found"]), 0.8).otherwise(0.0) if kind == "iban" else F.lit(0.3)
    first = F.greatest(F.lit(1), s["start"].cast("int") - REACH + 1)
    near = F.lower(F.substring(text, first, s["start"].cast("int") - first + 1))
    return sure + F.when(near.rlike(CONTEXT[kind]), 0.4).otherwise(0.0)


def personal_spans(text: Column) -> dict[str, Column]:
    """Per kind, the confirmed spans as ``array<struct<start, end, found>>`` in code points.

    A null text has none.  Spans of one kind never overlap; kinds may.
    """
    return {
        "email": find_spans(text, EMAIL),
        "ip": F.filter(find_spans(text, IP), _is_ip),
        "card": F.filter(find_spans(text, CARD), _is_card),
        "phone": F.filter(find_spans(text, PHONE), _is_phone),
        "iban": F.filter(find_spans(text, IBAN), lambda s: _score("iban", text, s) >= MIN_SCORE),
        "local_phone": F.filter(find_spans(text, LOCAL_PHONE), lambda s: _score("local_phone", text, s) >= MIN_SCORE),
    }


def label(kind: str) -> Column:
    """The spans of column ``kind`` as ``kind:start:end`` strings."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def find_personal(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column of spans for each kind.

    Repeated rows are scanned alike and null ids are kept; other columns are left out.
    """
    return docs.select("doc_id", *[v.alias(k) for k, v in personal_spans(text_of()).items()])


def mask_personal(docs: DataFrame, column: str = "text") -> DataFrame:
    """The documents with every confirmed span replaced by its kind in angle brackets, such as ``<email>``."""
    text = text_of(column)

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                     F.lit(kind).alias("kind")))
    spans = F.flatten(F.array(*[named(kind, found) for kind, found in personal_spans(text).items()]))

    def cut(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] >= done["at"], F.struct(
            s["end"].alias("at"), F.concat(done["out"], gap, F.lit("<"), s["kind"], F.lit(">")).alias("out"))
        ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out")))

    masked = F.aggregate(
        F.sort_array(spans), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), cut,
        lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return docs.withColumn(column, F.when(F.col(column).isNotNull(), masked))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of the four common kinds."""
    found = find_personal(read_table(spark, data_dir, "documents"))
    base = F.flatten(F.array(*[label(k) for k in KINDS]))
    return found.select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, *[label(k) for k in EXTRA_KINDS]), ",").alias("spans"))
