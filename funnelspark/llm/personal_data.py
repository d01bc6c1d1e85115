"""Personal data in text: patterns propose spans, checksums confirm them, and nearby words adjust their score.

Only built-in column functions are used, and each document is handled within its own row, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, functions as F

from funnelspark.llm.common import let

NEARBY = 40  # characters before and after a span in which context words count
THRESHOLD = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (less 9 when above 9), divisible by 10."""
    reverse = F.split(F.reverse(digits(value)), "")
    doubled = F.transform(reverse, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise(
        x.cast("int") * 2 - F.when(x.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def iban_valid(value: Column) -> Column:
    """The first four characters moved to the end and letters read as 10 to 35: remainder 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    remainder = F.aggregate(F.split(turned, ""), F.lit(0), lambda a, x: F.when(
        F.ascii(x) >= 65, (a * 100 + F.ascii(x) - 55) % 97).otherwise((a * 10 + F.ascii(x) - 48) % 97))
    return remainder == 1


# Length of an IBAN by country, where all that follows the country is digits, and where letters may stand in it too.
IBAN_DIGITS = """AE23 AT20 BA20 BE16 BI27 CR22 CZ24 DE22 DJ27 DK18 EE20 EG29 ES24 FI18 FO18 GL18 HR21 HU28 IL23 IS26 LT20
    LY25 ME22 MN20 MR27 NO15 PL28 PT25 RS22 SD18 SE24 SI19 SK24 SO23 ST25 TL23 TN24 VA22 XK20"""
IBAN_MIXED = """AD24 AL28 AO25 AZ28 BF28 BG22 BH22 BJ28 BR29 BY28 CF27 CG27 CH21 CI28 CM27 CV25 CY28 DO28 DZ26 FK18 FR27
    GA27 GB22 GE22 GI23 GQ27 GR27 GT28 GW25 HN28 IE22 IQ23 IR26 IT27 JO30 KM27 KW30 KZ20 LB28 LC32 LI21 LU20 LV21 MA28
    MC27 MD24 MG27 MK19 ML28 MT31 MU30 MZ25 NE28 NI28 NL18 OM23 PK24 PS29 QA29 RO24 RU33 SA24 SC31 SM27 SN28 SV28 TD27
    TG28 TR26 UA29 VG24 YE30"""


def iban_pattern() -> str:
    """An IBAN ends where its country's length says, whatever word or number follows it."""
    countries = defaultdict(list)
    for listed, sign in ((IBAN_DIGITS, "[0-9]"), (IBAN_MIXED, "[A-Z0-9]")):
        for entry in listed.split():
            countries[sign, int(entry[2:])].append(entry[:2])
    forms = "|".join(rf"(?:{'|'.join(own)})[0-9]{{2}}(?:\x20?{sign}){{{length - 4}}}"
                     for (sign, length), own in countries.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """`hint` and a match of `sign` must occur in a text for `pattern` to match it; `score` counts for a valid span, `near` is added when
    one of the `context` words stands close by."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str = ""
    near: float = 0.0
    sign: str = "[0-9]"


PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Repetitions are possessive and start at the edge of a run, so that matching time stays linear and the matcher's
# stack flat on very long runs of word characters, digits or dots.
BASE_KINDS = (
    Kind("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, sign="@"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), 0.6,
         r"\b(?:ip|address|host|server)\b", 0.3),
    # A maximal chain of digits with single blanks or hyphens between them, of 14 to 19 digits.
    Kind("card", "", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])", luhn_valid, 0.7,
         r"\b(?:card|visa|credit|payment)\b", 0.2),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(digits(v)).between(10, 15), 0.6,
         r"\b(?:phone|call|tel|mobile)\b", 0.3),
)
MORE_KINDS = (
    Kind("iban", "", iban_pattern(), iban_valid, 0.8,
         r"\b(?:iban|account|bank)\b", 0.2),
    # Nine digits in groups of 3, 2 and 4 carry no checksum, so only a context word makes them a number of this kind.
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, r"\b(?:ssn|social security)\b", 0.5),
)
KINDS = BASE_KINDS + MORE_KINDS


def _split_by(rows: DataFrame, kinds: tuple[Kind, ...]) -> DataFrame:
    """For each kind, the texts it matches (`found_*`) and the texts between them (`gaps_*`, one more)."""
    none = F.array().cast("array<string>")
    rows = rows.withColumn("has_digit", F.col("text").rlike("[0-9]"))
    found = {f"found_{k.name}": F.when(
        F.contains("text", F.lit(k.hint)) if k.name == "email" else F.col("has_digit") & F.contains("text", F.lit(k.hint)),
        F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(none) for k in kinds}
    return rows.withColumns(found).withColumns({
        f"gaps_{k.name}": F.when(F.size(f"found_{k.name}") > 0, F.split("text", k.pattern, -1)).otherwise(none)
        for k in kinds})


def _around(found: Column, gaps: Column, i: Column) -> Column:
    """The text within NEARBY characters of match `i`, other matches included.

    No match is empty, so NEARBY gaps and matches on each side reach far enough, and long texts take linear time.
    """
    def joined(first: Column, count: Column) -> Column:
        return F.array_join(F.transform(F.slice(gaps, first + 1, count), lambda gap, k: F.concat(
            gap, F.coalesce(F.get(found, first + k), F.lit("")))), "")

    first = F.greatest(i - NEARBY, F.lit(0))
    before = F.concat(joined(first, i - first), F.get(gaps, i))
    return F.concat_ws(" ", F.right(before, F.lit(NEARBY)), F.left(joined(i + 1, F.lit(NEARBY)), F.lit(NEARBY)))


def _score(kind: Kind, found: Column, gaps: Column, i: Column) -> Column:
    score = F.lit(kind.score)
    if kind.context:
        score = score + F.when(F.lower(_around(found, gaps, i)).rlike(kind.context), kind.near).otherwise(0.0)
    return F.when(kind.valid(F.get(found, i)), score).otherwise(0.0)


def _running_totals(values: Column, block: int = 256) -> Column:
    """Sums of all values up to each one, block by block: growing one long array would copy it for each value."""
    blocks = F.transform(F.sequence(F.lit(0), F.size(values) - 1, F.lit(block)), lambda at: F.slice(values, at + 1, block))
    zero = F.array(F.lit(0))

    def sums(own: Column) -> Column:
        """0 and the sums up to each value."""
        return F.aggregate(own, zero, lambda so_far, x: F.concat(so_far, F.array(F.element_at(so_far, -1) + x)))

    def within_blocks(before: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda own, i: F.transform(
            F.slice(sums(own), 2, block), lambda x: x + F.get(before, i))))

    return let(sums(F.transform(blocks, lambda own: F.aggregate(own, F.lit(0), lambda a, x: a + x))), within_blocks)


def _spans(kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind with their code-point offsets, from the lengths of gaps and matches."""
    found, gaps = F.col(f"found_{kind.name}"), F.col(f"gaps_{kind.name}")
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")

    def placed(ends: Column) -> Column:
        return F.transform(found, lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"), F.lit(order).alias("rank"), F.get(ends, i).alias("end"),
            F.lit(kind.name).alias("kind"), _score(kind, found, gaps, i).alias("score")))

    ends = _running_totals(F.transform(found, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)))
    return F.when(F.size(found) > 0, F.filter(let(ends, placed), lambda s: s["score"] >= THRESHOLD)).otherwise(none)


def _masked(kind: Kind, text: Column) -> Column:
    def replaced(found: Column, gaps: Column) -> Column:
        parts = F.transform(gaps, lambda gap, i: F.concat(gap, F.when(F.get(found, i).isNull(), "").when(
            _score(kind, found, gaps, i) >= THRESHOLD, f"<{kind.name.upper()}>")
            .otherwise(F.get(found, i))))
        return F.array_join(parts, "")

    found = F.when(F.contains(text, F.lit(kind.hint)) & text.rlike(kind.sign),
                   F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)))
    return let(found, lambda own: F.when(F.size(own) > 0, let(
        F.split(text, kind.pattern, -1), lambda gaps: replaced(own, gaps))).otherwise(text))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """(id, spans) for every row: array of (start, rank, end, kind, score) by start, then order of `kinds`.

    Offsets count code points, the end is exclusive. A null or empty text has no spans. Matches of one kind do not
    overlap; spans of different kinds may. Repeated rows each give a row; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return _split_by(rows, kinds).select("id", F.array_sort(F.concat(
        *[_spans(k, i) for i, k in enumerate(kinds)])).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """`docs` with every confirmed span replaced by its kind in angle brackets, such as <EMAIL>.

    Kinds are replaced one after another, in the order of `kinds`. Null texts stay null; other columns pass
    through under their own names.
    """
    text = F.col(text_col)
    for kind in kinds:
        text = let(text, partial(_masked, kind))
    return docs.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
