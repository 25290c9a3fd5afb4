"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a span that are searched for context words, and what such a word adds.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5

#: Characters of a bank account number by country code.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD TG",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}


def _account_pattern() -> str:
    """Account numbers, plain or in groups of four, that end where their country's do, whatever word or number follows.

    Other lengths and country codes are proposed up to the last group that fits, but not into an account after them.
    """
    def grouped(chars: int) -> str:
        rest = f" [A-Z0-9]{{{chars % 4}}}" if chars % 4 else ""
        return f"(?: [A-Z0-9]{{4}}){{{chars // 4 - 1}}}{rest}"

    sized = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{n - 4}}}|{grouped(n)})(?![A-Za-z0-9])"
                     for n, codes in ACCOUNT_CHARS.items())
    start = f"(?:{'|'.join(ACCOUNT_CHARS.values()).replace(' ', '|')})[0-9]{{2}} "
    other = f"[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?: (?!{start})[A-Z0-9]{{4}}){{2,7}}(?: [A-Z0-9]{{1,3}})?)(?![A-Za-z0-9])"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{sized}|{other})"


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9][0-9]?)"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """14 to 19 digits whose Luhn sum ends in 0: from the right, every second digit counts double, less 9 if over 9."""
    digits = F.reverse(_digits(match))
    values = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.when(F.length(digits).between(14, 19), F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0).otherwise(False)


def _mod97(match: Column) -> Column:
    """Account numbers are valid if, with the first four characters put last and A-Z read as 10-35, they leave 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: F.when(
        c >= "A", (a * 100 + F.ascii(c) - 55) % 97).otherwise((a * 10 + F.ascii(c) - 48) % 97)) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  Texts without ``hint`` can't hold it; ``score`` is that of a confirmed span."""

    name: str
    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str


#: A match starts where its first run of characters does, or where the last match ended (\G).  So a long run is
#: read once, not once from each of its characters; runs never give characters back (++).
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda m: m.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"), 0.6, "address|host|server|login|\\bip\\b"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _luhn, 0.7, "card|karte|carte|tarjeta|visa|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda m: F.length(_digits(m)).between(10, 15), 0.6, "phone|call|mobile|telefon|\\btel\\b"),
    Kind("iban", _account_pattern(), "", _mod97, 0.7, "iban|account|konto|compte|cuenta"),
    Kind("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", lambda m: F.lit(True), 0.3,
         "social security|\\bssn\\b"),
)


def _spans(text: Column, order: int, kind: Kind, wide: Column, lead: Column) -> Column:
    """Confirmed matches of one kind with their places, which follow from the lengths of the text between matches.

    Context words are looked for in ``wide``, which holds the text after ``lead`` other characters.
    """
    gaps, matches = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,kind_order:int,kind:string,end:int,match:string>>")
    placed = F.aggregate(
        F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match")),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
            F.when(kind.confirmed(x["match"]), F.concat(a["found"], F.array(F.struct(
                (a["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("kind_order"), F.lit(kind.name).alias("kind"),
                (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), x["match"].alias("match")))))
            .otherwise(a["found"]).alias("found")))["found"]

    def scored(s: Column) -> Column:
        first = F.greatest(lead + s["start"] + 1 - CONTEXT_CHARS, F.lit(1))
        near = F.lower(wide.substr(first, s["end"] - s["start"] + 2 * CONTEXT_CHARS))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(s["start"], s["kind_order"], s["kind"], s["end"], F.least(score, F.lit(1.0)).alias("score"))

    kept = F.filter(F.transform(placed, scored), lambda s: s["score"] >= MIN_SCORE)
    return F.when(text.contains(kind.hint) & text.rlike(kind.pattern), kept).otherwise(F.array().cast(
        "array<struct<start:int,kind_order:int,kind:string,end:int,score:double>>"))


def _every_span(text: Column, wide: Column, lead: Column) -> Column:
    every = F.concat(*[F.coalesce(_spans(text, i, k, wide, lead), F.array()) for i, k in enumerate(KINDS)])
    return F.transform(F.array_sort(every), lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"]))


#: Longer texts are searched in pieces of about this many characters, as the time for one piece grows with its square.
PIECE_CHARS = 8000
#: A piece ends where no match can go on: after a space behind a small letter, or a character that no kind of match holds.
PIECE = rf"(?s).{{{PIECE_CHARS}}}.*?(?:[a-z] |[^A-Za-z0-9._%+@ ()-]|\z)|.+\z"


def _spans_by_piece(text: Column) -> Column:
    """`_every_span` of a long text, piece by piece, each with the context that its neighbours hold."""
    none = F.array().cast("array<struct<start:int,text:string>>")
    pieces = F.aggregate(
        F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda a, p: F.struct((a["at"] + F.length(p)).alias("at"), F.concat(
            a["found"], F.array(F.struct(a["at"].alias("start"), p.alias("text")))).alias("found")))["found"]

    def searched(all_pieces: Column) -> Column:
        def one(piece: Column, i: Column) -> Column:
            before = F.when(i > 0, F.right(F.get(all_pieces, i - 1)["text"], F.lit(CONTEXT_CHARS))).otherwise("")
            after = F.coalesce(F.left(F.get(all_pieces, i + 1)["text"], F.lit(2 * CONTEXT_CHARS)), F.lit(""))
            found = F.transform(F.array(F.concat(before, piece["text"], after)),
                                lambda wide: _every_span(piece["text"], wide, F.length(before)))[0]
            return F.transform(found, lambda s: F.struct(
                s["kind"].alias("kind"), (s["start"] + piece["start"]).alias("start"), (s["end"] + piece["start"]).alias("end"),
                s["score"].alias("score")))
        return F.flatten(F.transform(all_pieces, one))

    # The list of pieces is put in an array of its own, so that it is made once and not for each piece.
    return F.transform(F.array(pieces), searched)[0]


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text, an array of structs ``kind, start, end, score`` by start and then kind.

    Offsets count code points; NULL and empty texts have none.  Per kind, matches are taken from left to right
    without overlap, and one that fails its check is dropped whole.  Checks are the Luhn sum for cards, the rest by
    97 for bank accounts, value or length for addresses and phones.  Social security numbers have no checksum and
    need a context word nearby.
    """
    return F.when(F.length(text) > 2 * PIECE_CHARS, _spans_by_piece(text)).otherwise(_every_span(text, text, F.lit(0)))


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with their `personal_spans` in the column ``personal_data``, which replaces one of that name."""
    return docs.withColumn("personal_data", personal_spans(F.col("text")))
