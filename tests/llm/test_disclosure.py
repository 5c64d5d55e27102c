"""Personal data and disclosing words. All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import pytest

from payerlake.llm import disclosure

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "no data", "a@b.c_d@e.f, x@y.z.", "é🙂 mail me.x+1@mail.example.com.", "@@ a@b a@b. .@-.-",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.002.003.0004", "4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111",
    "+1 (415) 555-0100. +12 +123456789012345 +1234567890123456 +49 30 1234567-", "79927398713 378282246310005 " * 400,
    "9" * 30_000, "a." * 30_000 + "@", "x@y.org " * 3000, "same 10.0.0.1", "same 10.0.0.1",
]


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return kind == "email" or (12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)


def test_spans_equal_plain_patterns(spark):
    rows = spark.createDataFrame([(k, t, "x", 3) for k, t in enumerate(TEXTS)] + [(13, TEXTS[13], "x", 3)], "doc_id int, text string, spans string, email int")
    found = disclosure.sanitise(rows).collect()
    assert len(found) == len(TEXTS) + 1 and found[0].email == 3
    for row in found:
        text = row.text or ""
        want = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) if len(text) < 29_000 or kind == "card" for m in re.finditer(p, text) if valid(kind, m.group())]
        assert [tuple(s) for s in row.spans] == sorted(want)
    texts = {r.doc_id: r.sanitised for r in found}
    assert texts[4] == "é🙂 mail [email]." and texts[2] == "no data" and texts[0] == ""
    assert disclosure.sanitise(rows.limit(0)).isEmpty()


@pytest.fixture(scope="module")
def letters(spark):
    """Ten letters that a nickname signs with its address, among many others."""
    fill = [f"letter {k} of {k * 7} things, written by {w} for b{k}@mail.example.com" for k, w in enumerate(["Ann", "Bob", "Zoe", "Kim"] * 300)]
    signed = [f"a{k} b{k} c{k} Quixby d{k} reach at q.one@mail.example.com e{k} f{k} thanks" for k in range(10)]
    return spark.createDataFrame([(t,) for t in [*fill, *signed, "Quixby was here", "Quince and Quebec"] + ["Queen Quality"] * 40], "text string")


def test_words_that_disclose_an_address_are_generalised(letters):
    found = {r.text: r.sanitised for r in disclosure.sanitise(letters).collect()}
    assert found["Quixby was here"] == "Q. was here" and found["Quince and Quebec"] == "Quince and Quebec"
    assert found["a1 b1 c1 Quixby d1 reach at q.one@mail.example.com e1 f1 thanks"].startswith("a1 b1 c1 Q. d1 ")
    few = {r.text: r.sanitised for r in disclosure.sanitise(letters.where("text NOT LIKE 'Queen%' AND text NOT LIKE 'Quince%'")).collect()}
    assert few["Quixby was here"] == "[removed] was here"
    assert not any("Ann" in t and "Ann" not in s for t, s in found.items())
