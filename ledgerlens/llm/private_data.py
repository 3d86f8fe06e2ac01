"""Personal data in texts: patterns propose spans, check digits confirm them, words nearby adjust their scores.

E-mail and IP addresses, card and phone numbers are told by their form alone and
always stay. Account and tax numbers look like many other numbers: they need
right check digits, and tax numbers also a word nearby that says what they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans below this score are left out.
MIN_SCORE = 0.5
#: Characters on either side of a span in which context words count.
NEARBY = 60

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A look back before the digits keeps long runs from being tried again from each of their digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_TAX_ID = re.compile(r"(?<![A-Za-z0-9.-])(?:[0-9]{7,8}|[0-9]{1,2}\.[0-9]{3}\.[0-9]{3})-[0-9Kk](?![A-Za-z0-9-])")
_DIGITS = re.compile(r"[0-9]")

#: Characters in an international bank account number, by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22,
    "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24,
    "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an account number, letters as 10 to 35 and its first four characters last, leaves 1 modulo 97."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def passes_mod11(number: str, check: str) -> bool:
    """Whether ``check`` (0 to 9 or K) is the check digit of ``number`` with weights 2 to 7 from the right."""
    rest = -sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(number))) % 11
    return "0123456789K"[rest] == check.upper()


Spans = Iterator[tuple[int, int]]


def _emails(text: str) -> Spans:
    """From each @ back over the characters that may come before it, so that a long word is read once."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        if domain:
            start = at
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                last = domain.end()
                yield start, last
        at = text.find("@", at + 1)


def _matches(pattern: re.Pattern, confirm: Callable[[str], bool]) -> Callable[[str], Spans]:
    return lambda text: (m.span() for m in pattern.finditer(text) if confirm(m[0]))


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _ibans(text: str) -> Spans:
    for m in _IBAN.finditer(text):
        places = [i for i, c in enumerate(m[0]) if c != " "]
        size = IBAN_LENGTHS.get(m[0][:2], 0)
        if 0 < size <= len(places):
            stop = m.start() + places[size - 1] + 1
            if not text[stop:stop + 1].isalnum() and passes_mod97(text[m.start():stop].replace(" ", "")):
                yield m.start(), stop


def _is_tax_id(found: str) -> bool:
    number, check = found.replace(".", "").split("-")
    return passes_mod11(number, check)


class Kind(NamedTuple):
    """How spans of one kind are found, what they score alone, and the words nearby that add 0.2 to it."""

    find: Callable[[str], Spans]
    score: float
    context: re.Pattern


def _words(*words: str) -> re.Pattern:
    return re.compile(rf"(?i)(?<!\w)(?:{'|'.join(words)})(?!\w)")


#: Kinds in the order in which their spans are listed.
KINDS = {
    "email": Kind(_emails, 0.8, _words("e-?mail", "mail", "contact", "correo", "courriel")),
    "ip": Kind(_matches(_IP, _is_ip), 0.6, _words("ip", "host", "server", "address", "login")),
    "card": Kind(_matches(_CARD, _is_card), 0.7, _words("card", "visa", "mastercard", "amex", "tarjeta", "carte", "karte")),
    "phone": Kind(_matches(_PHONE, lambda found: 9 <= len(_DIGITS.findall(found)) <= 15), 0.6,
                  _words("phone", "tel", "call", "mobile", "fax", "whatsapp", "telefon", "tel[eé]fono", "t[eé]l[eé]phone")),
    "iban": Kind(_ibans, 0.7, _words("iban", "account", "bank", "cuenta", "konto", "compte")),
    "tax_id": Kind(_matches(_TAX_ID, _is_tax_id), 0.4, _words("rut", "run", "tax", "taxpayer", "vat", "contribuyente")),
}
#: Kinds whose spans stay whatever stands near them.
PLAIN_KINDS = ("email", "ip", "card", "phone")


def find_spans(text: str | None, min_score: float = MIN_SCORE) -> list[dict]:
    """Spans of personal data by kind and place; places count code points, ``stop`` comes after the last one."""
    found = []
    for name, kind in KINDS.items():
        for start, stop in kind.find(text or ""):
            near = kind.context.search(text[max(0, start - NEARBY):start]) or kind.context.search(text[stop:stop + NEARBY])
            score = round(kind.score + (0.2 if near else 0.0), 2)
            if score >= min_score or name in PLAIN_KINDS:
                found.append({"kind": name, "start": start, "stop": stop, "score": score})
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])


def with_spans(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``spans``: kind, start, stop and score of all personal data in ``text``.

    NULL and empty texts have none. Equal rows get equal spans. An older
    ``spans`` column is replaced; other columns stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array([find_spans(text.as_py(), min_score) for text in batch.column("text")], pa.list_(_SPAN))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "spans"])

    kept = docs.drop("spans")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields]
    return kept.mapInArrow(run, ", ".join([*fields, "spans array<struct<kind: string, start: long, stop: long, score: double>>"]))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans the one that starts first counts."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"),
                                                               s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("place"))
    piece = lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int"))
    step = lambda s, x: F.when(x["start"] < s["place"], s).otherwise(F.struct(
        F.concat(s["done"], piece(s["place"], x["start"]), F.lit("["), x["kind"], F.lit("]")).alias("done"),
        x["stop"].alias("place")))
    return F.aggregate(order, start, step, lambda s: F.concat(s["done"], F.substring(
        text, (s["place"] + 1).cast("int"), F.char_length(text))))
