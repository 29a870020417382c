"""Personal data against plain regular expressions evaluated row by row."""

from __future__ import annotations

import random
import re

from bedside.llm import pii
from tests.llm.rows import ODD, documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def expected(text: str | None) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return sorted(found)


# Invented for the test: no address, number or account belongs to anyone.
MADE_UP = [
    "write to a.b@c.example_d@e.example, x@y, @z.example or +q%@h-i.j.k.l.",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.4 and 9.9.9",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
    "call +1 (555) 010-9999, +44.20.7946.0958 é \U0001F600 +49 30 901820",
    "konto DE89 3704 0044 0532 0130 00 und GB82WEST12345698765432 nicht DE88370400440532013000",
]


def noisy() -> list[str]:
    rnd = random.Random(5)
    pieces = ["1", "22", ".", "@", "-", " ", "+", "a", "b.c", "(", "4111111111111111", "255", "é", "x@y.z"]
    return ["".join(rnd.choice(pieces) for _ in range(60)) for _ in range(300)]


def test_same_spans_as_plain_patterns(spark):
    texts = [*ODD, *MADE_UP, *noisy()]
    rows = pii.find_personal_data(documents(spark, texts)).select("doc_id", "pii_spans").collect()
    for row in rows:
        got = [tuple(s)[:4] for s in row["pii_spans"] if s["kind"] in PLAIN]
        assert got == expected(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_account_numbers_need_their_checksum(spark):
    spans = pii.find_personal_data(documents(spark, MADE_UP)).collect()[4]["pii_spans"]
    assert [MADE_UP[4][s["start"] : s["end"]] for s in spans if s["kind"] == "iban"] == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]


def test_account_numbers_end_where_their_country_says(spark):
    # Published sample numbers; the texts around them are made up for the test.
    numbers = ["ES91 2100 0418 4502 0005 1332", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "MT84MALT011000012345MTLCAST001S", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    after = ["", " CAIXESBB", " CAIXESBBXXX", " 12 Euro", " 1200", " EURO", " Euro", ", BIC CAIXESBB"]
    texts = [f"konto {number}{rest}" for number in numbers for rest in after]
    docs = documents(spark, texts)
    for row in pii.find_personal_data(docs).collect():
        found = [row["text"][s["start"] : s["end"]] for s in row["pii_spans"] if s["kind"] == "iban"]
        assert found == [numbers[row["doc_id"] // len(after)]], row["text"]
    for row in pii.redact_personal_data(docs).collect():
        assert row["text"] == f"konto [IBAN]{after[row['doc_id'] % len(after)]}"


def test_nearby_words_raise_the_score(spark):
    texts = ["my card 4111111111111111", "x 4111111111111111"]
    near, far = (r["pii_spans"][0]["score"] for r in pii.find_personal_data(documents(spark, texts)).orderBy("doc_id").collect())
    assert near > far


def test_redaction_leaves_other_text(spark):
    texts = [None, "", "clean text 12", *MADE_UP]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in pii.redact_personal_data(docs).collect()}
    assert [got[i]["text"] for i in range(3)] == texts[:3]
    assert got[6 - 1]["text"].startswith("card [CARD] or 4111-1111-1111-1112")
    assert got[6]["text"] == "call [PHONE], [PHONE] é \U0001F600 [PHONE]"
    assert pii.redact_personal_data(docs).columns == docs.columns


def test_numbers_with_digits_beside_them(spark):
    """Invented numbers next to dates and counts, which the plain patterns take for one number."""
    texts = {
        "pay 4111 1111 1111 1111 12/27": "pay [CARD] 12/27",
        "order 2 4111 1111 1111 1111": "order 2 [CARD]",
        "+1 555 010 9999 2024-01-05": "[PHONE] 2024-01-05",
        "4111 1111 1111 1112 12/27": "4111 1111 1111 1112 12/27",
        "card 4111-1111-1111-1111": "card [CARD]",
    }
    docs = documents(spark, list(texts))
    assert [r["text"] for r in pii.redact_personal_data(docs).orderBy("doc_id").collect()] == list(texts.values())
    found = pii.find_personal_data(docs).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["pii_spans"]] for r in found] == [["card_number"], ["card_number"], ["phone_number"], [], ["card"]]
    ships, hosts = pii.find_personal_data(documents(spark, ["ship 10.0.0.1", "ip 10.0.0.1"])).orderBy("doc_id").collect()
    assert ships["pii_spans"][0]["score"] < hosts["pii_spans"][0]["score"]
