"""Personal data in text: patterns propose spans, checksums and nearby words judge them.

Everything is column expressions.  Positions come from splitting a text at the
matches: the pieces between them and the matches themselves have known
lengths, so running sums give every start without a second search.

The patterns are anchored at the beginning of a run of their characters, or
where the previous match ended, and never give characters back.  That finds the
same leftmost matches as the plain patterns, in time linear in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Countries by the length of their account numbers, which tells where a number ends.
_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(
    rf"(?:{names})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") for n, names in _COUNTRIES.items()
)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap pattern that every text holding the kind has,
    ``context`` are words that raise a span's score when they occur shortly
    before it, and ``base`` is the score of a confirmed span without them.
    """

    name: str
    pattern: str
    needs: str
    context: str
    base: float


EMAIL = Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "e?mail|contact|write|kontakt|correo", 0.9)
IP = Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "ip|address|host|server|adresse", 0.6)
CARD = Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}", "card|visa|credit|karte|carte|tarjeta", 0.7)
PHONE = Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobile|fax", 0.7)
IBAN = Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", "iban|bank|account|konto|compte|cuenta", 0.8)

# The plain patterns take all digits that follow or go before, such as an expiry date or a
# year, and then fail their check.  These two know where the groups of a number end.
CARD_NUMBER = Kind(
    "card_number",
    r"(?<![0-9])(?:[2-6][0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    CARD.needs,
    CARD.context,
    0.7,
)
PHONE_NUMBER = Kind(
    "phone_number",
    r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
    PHONE.needs,
    PHONE.context,
    0.6,
)

#: In the order in which spans with the same start are listed.
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, CARD_NUMBER, PHONE_NUMBER)
#: Kinds that are left out where a span of another kind has the same place.
_WITHIN = {CARD_NUMBER: CARD, PHONE_NUMBER: PHONE}
BASE_KINDS = (EMAIL, IP, CARD, PHONE)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _mod97(match: Column) -> Column:
    """Whether an account number passes the mod-97 check."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    code = lambda c: F.when(c.rlike("^[0-9]$"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda a, c: F.when(code(c) > 9, (a * 100 + code(c)) % 97).otherwise((a * 10 + code(c)) % 97)
    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1


def confirmed(kind: Kind, match: Column) -> Column:
    """Whether a proposed span is valid for its kind."""
    if kind.name == "ip":
        return match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind.name == "card":
        return F.when(F.length(match) < 14, False).otherwise(F.length(_digits(match)).between(14, 19) & _luhn(_digits(match)))
    if kind.name == "card_number":
        return _luhn(_digits(match))
    if kind.name.startswith("phone"):
        return F.length(_digits(match)).between(10, 15)
    if kind.name == "iban":
        return _mod97(match)
    return F.lit(True)


def _spans(text: Column, found: Column, kind: Kind) -> Column:
    """Array of (start, end, kind, score) of the confirmed ones among the matches ``found``."""
    pieces = F.split(text, kind.pattern, -1)
    state = "struct<at:int,spans:array<struct<start:int,rank:int,end:int,kind:string,score:double>>>"
    empty = F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(state)
    pairs = F.zip_with(pieces, found, lambda p, m: F.struct(p.alias("p"), m.alias("m")))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["p"])
        end = start + F.coalesce(F.length(pair["m"]), F.lit(0))
        near = F.lower(F.right(pair["p"], F.lit(40))).rlike(rf"\b(?:{kind.context})\b")
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.base) + F.when(near, 1 - kind.base).otherwise(0.0) * 0.8).alias("score"),
        )
        keep = pair["m"].isNotNull() & confirmed(kind, pair["m"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans")).cast(state)

    spans = F.aggregate(pairs, empty, step, lambda acc: acc["spans"])
    return F.when(F.exists(found, lambda m: confirmed(kind, m)), spans).otherwise(empty["spans"])


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii_spans") -> DataFrame:
    """Add ``into``: the confirmed spans of every text, by start and then kind.

    A span is (start, rank, end, kind, score): code points with an exclusive
    end, the kind's place in the list, and a score from 0 to 1 that words nearby
    raise.  A null or empty text has no spans.  A column already named
    ``into`` is replaced; all other columns pass through.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    names = {k: f"_{into}_{k.name}" for k in KINDS}
    none = F.array().cast("array<string>")
    matches = {names[k]: F.when(source.rlike(k.needs), F.regexp_extract_all(source, F.lit(k.pattern), F.lit(0))).otherwise(none) for k in KINDS}
    found = docs.withColumns(matches)
    places = {k: f"_{into}_{k.name}_places" for k in KINDS}
    found = found.withColumns({places[k]: _spans(source, F.col(names[k]), k) for k in KINDS})
    apart = lambda k, other: F.filter(places[k], lambda s: ~F.exists(places[other], lambda o: (o["start"] <= s["start"]) & (s["end"] <= o["end"])))
    spans = [apart(k, _WITHIN[k]) if k in _WITHIN else F.col(places[k]) for k in KINDS]
    return found.withColumn(into, F.array_sort(F.concat(*spans))).drop(*names.values(), *places.values())


def render_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each confirmed span in ``text`` by its kind in brackets.

    Kinds are replaced one after another, those whose spans may contain
    another kind's digits first.  A null text stays null, every row and every
    other column stays as it is.
    """
    for kind in (EMAIL, IBAN, PHONE, PHONE_NUMBER, CARD, CARD_NUMBER, IP):
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        mark = F.lit(f"[{kind.name.split('_')[0].upper()}]")
        put = F.transform(found, lambda m: F.when(confirmed(kind, m), mark).otherwise(m))
        parts = F.zip_with(F.split(text, kind.pattern, -1), put, lambda p, m: F.array(p, F.coalesce(m, F.lit(""))))
        docs = docs.withColumn(text, F.when(F.col(text).rlike(kind.needs), F.array_join(F.flatten(parts), "")).otherwise(F.col(text)))
    return docs
