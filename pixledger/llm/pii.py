"""Find personal data in text with column expressions only.

A regular expression proposes the spans of each kind, a validator such as the
Luhn or mod-97 checksum confirms them, and words near a span raise its score.
Kinds that a pattern alone can't tell, such as a bare number, are kept only
with such a word nearby.

Patterns never repeat a group without a small limit, since Java's matcher
recurses there and fails on long texts. Where a pattern needs that, its separators are first replaced, in a
copy of the text, by a mark that one character class can hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixledger.llm.rows import read_table

#: Stands for a joining character in the searched copy; no sound text has it, as Unicode assigns it to none.
_MARK = chr(0xFFFF)
#: Takes the mark's place should a text have it all the same; it joins nothing.
_NO_MARK = chr(0xFFFE)
#: Spans handled together.
BLOCK = 64
#: Characters on either side of a span in which context words count.
CONTEXT = 40
LEAST_SCORE = 0.5
NEAR_WORD = 0.3

_SPAN = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _is_card(found: Column) -> Column:
    return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))


def _is_phone(found: Column) -> Column:
    return F.length(_digits(found)).between(9, 15)


def _is_iban(found: Column) -> Column:
    """The country and check digits moved to the end, letters read as 10 to 35, leave 1 modulo 97."""
    plain = F.replace(found, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "(?!^)(?!$)")

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(turned, F.lit(0), add) == 1


def _is_cpf(found: Column) -> Column:
    """Brazil's taxpayer number: two check digits, each a weighted sum modulo 11."""
    digits = F.transform(F.split(_digits(found), "(?!^)(?!$)"), lambda d: d.cast("int"))

    def check(n: int) -> Column:
        total = sum((digits[k] * (n + 1 - k) for k in range(n)), F.lit(0))
        return digits[n] == total * 10 % 11 % 10

    return check(9) & check(10)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found."""

    name: str
    #: A cheap pattern that every text with this kind matches.
    hint: str
    pattern: str
    score: float
    #: Words that make the kind more likely.
    near: str
    confirm: Callable[[Column], Column] | None = None
    #: Joining characters that the searched copy shows as the mark.
    joins: str | None = None


#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """IBANs end at their country's length, whatever follows."""
    sized = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: *+[A-Z0-9]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{sized})(?![A-Za-z0-9])"


_LOCAL, _LABEL = f"A-Za-z0-9._%+{_MARK}-", "A-Za-z0-9-"

KINDS = (
    Kind("email", "@", f"(?:\\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_LABEL}]++{_MARK}[{_MARK}{_LABEL}]++", 0.9, "mail|contact",
         joins=f"(?<=[{_LABEL}])\\.(?=[{_LABEL}])"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server", _is_ip),
    Kind("card", "[0-9]", f"[0-9][0-9{_MARK}]++", 0.7, "card|visa|master|credit|cart[ãe]o|pagamento", _is_card,
         joins="(?<=[0-9])[ -](?=[0-9])"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|mobile|call|fone|celular", _is_phone),
    Kind("iban", "[A-Z]{2}[0-9]{2}", _iban_pattern(), 0.9, "iban|account|bank|conta", _is_iban),
    Kind("cpf", r"[0-9]\.[0-9]{3}-", r"(?<![0-9.-])[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}(?![0-9-])", 0.8, "cpf|document", _is_cpf),
    Kind("ssn", "[0-9]-[0-9]{2}-", "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security"),
    Kind("secret", "[0-9A-Za-z_]{32}", "(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{32,}+", 0.3, r"token|secret|password|passwd|senha|api.?key"),
)
#: The kinds that patterns and validators alone define.
BASE_KINDS = ("email", "ip", "card", "phone")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column) -> Column:
    """The array's items in arrays of ``BLOCK``, as arrays grow item by item at a cost that grows with their square."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(items, at + 1, BLOCK))


def _spans_of(text: Column, kind: Kind) -> Column:
    copy = F.regexp_replace(F.translate(text, _MARK, _NO_MARK), kind.joins, _MARK) if kind.joins else text
    pieces = _bound(F.split(copy, kind.pattern, -1), lambda gaps: F.zip_with(
        F.zip_with(F.regexp_extract_all(copy, F.lit(kind.pattern), F.lit(0)), gaps, lambda found, before: F.struct(found.alias("found"), before.alias("before"))),
        F.slice(gaps, 2, F.size(gaps)), lambda piece, after: F.struct(piece["found"].alias("found"), piece["before"].alias("before"), after.alias("after"))))
    pieces = F.filter(pieces, lambda piece: piece["found"].isNotNull())  # the last gap follows no find

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["before"])
        end = start + F.length(piece["found"])
        near = F.lower(F.concat_ws(" ", F.right(piece["before"], F.lit(CONTEXT)), F.left(piece["after"], F.lit(CONTEXT))))
        score = F.when(near.rlike(kind.near), F.least(F.lit(1.0), F.lit(kind.score + NEAR_WORD))).otherwise(F.lit(kind.score))
        good = score >= LEAST_SCORE
        if kind.confirm:
            good = good & kind.confirm(piece["found"])
        span = F.array(F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score")))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["score"].alias("score")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    none, start = F.array().cast(_SPAN), F.lit(0).cast("bigint").alias("at")
    placed = F.transform(_bound(pieces, _blocks), lambda block: F.aggregate(block, F.struct(start, none.alias("spans")), place))
    found = F.aggregate(placed, F.struct(start, F.array().cast(f"array<{_SPAN}>").alias("spans")), append, lambda state: F.flatten(state["spans"]))
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def pii_spans(text: Column) -> Column:
    """All spans of personal data: kind, start and end (exclusive) in code points, and score.

    They are ordered by kind as listed, then by place. Null and empty texts have none.
    """
    return F.concat(*(_spans_of(F.coalesce(text, F.lit("")), kind) for kind in KINDS))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, such as ``[EMAIL]``; of overlapping spans the first is named."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cut(part: Column, first: Column) -> Callable[[Column, Column], Column]:
        """Adds what ``part`` of the text, which begins at ``first``, has before a span, and the span's name."""
        def add(state: Column, span: Column) -> Column:
            gap = F.greatest(span["start"] - state["at"], F.lit(0)).cast("int")
            name = F.when(span["start"] >= state["at"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                            F.concat(state["out"], F.substr(part, (state["at"] - first + 1).cast("int"), gap), name).alias("out"))
        return add

    def redact_block(state: Column, block: Column) -> Column:
        size = (F.array_max(F.transform(block, lambda s: s["end"])) - state["at"]).cast("int")
        made = _bound(F.substr(text, (state["at"] + 1).cast("int"), F.greatest(size, F.lit(0))), lambda part: F.aggregate(
            block, F.struct(state["at"].alias("at"), F.lit("").alias("out")), cut(part, state["at"])))
        return _bound(made, lambda m: F.struct(m["at"].alias("at"), F.concat(state["out"], F.array(m["out"])).alias("out")))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(_bound(ordered, _blocks), first, redact_block, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substr(text, (state["at"] + 1).cast("int"))))).otherwise(text)


def find_pii(docs: DataFrame) -> DataFrame:
    """The key column of ``docs`` and the ``spans`` of personal data in its text column."""
    key, text = docs.columns[:2]
    return docs.select(key, pii_spans(F.col(text)).alias("spans"))


def pii_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base kinds' places, and all places."""
    found = find_pii(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(places(of_kind(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
