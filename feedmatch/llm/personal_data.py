"""Personal data by anchor expansion.

One Aho-Corasick pass finds the characters that such data can't do without:
at-signs, plus signs, digits, URL schemes and words like ``IBAN``. A small parser
for each kind then expands from the anchor to exact boundaries and validates what
it finds. Text without anchors is never looked at again.

Kinds: ``email``, ``ip`` (four parts of at most 255), ``card`` (13 to 19 digits,
Luhn), ``phone`` (international, 9 to 15 digits), ``account`` (an IBAN with valid check
digits, in the same line as its cue and after it) and ``login`` (user and password in a URL, or the value
after ``password=``). Within a kind, spans are leftmost and don't overlap.

Defined cases: a NULL or empty text has no spans; very long texts are searched whole, in
time that grows with their length; repeated rows are all searched;
an empty table gives an empty result; extra columns don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmatch.llm.common import prepare_workers, read_input

KINDS = ("email", "ip", "card", "phone", "account", "login")
_DIGITS = "0123456789"
_CUES = {"@": "email", "+": "phone", "://": "login", "password=": "login", "PASSWORD=": "login", "Password=": "login",
         "IBAN": "account", "iban": "account", "Iban": "account"}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT_RUN = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATOR = re.compile(r"[\s:]{0,3}")
#: Numbers at the start of a word or right after their cue; they may overlap, as only the check digits tell which is one.
_ACCOUNT = re.compile(r"(?:(?<![A-Za-z0-9])|(?<=IBAN)|(?<=iban)|(?<=Iban))(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
_USER = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_VALUE = re.compile(r"[^\s&;,\"']+")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for cue, kind in _CUES.items():
        found.add_word(cue, (kind, len(cue)))
    for digit in _DIGITS:
        found.add_word(digit, ("digit", 1))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Check digit of payment cards: every second digit from the right is doubled."""
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def valid_iban(text: str) -> bool:
    """The number read with its first four characters last, letters as 10 to 35, leaves 1 when divided by 97."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by kind as listed and then by start."""
    spans = {kind: [] for kind in KINDS}
    done = dict.fromkeys([*KINDS, "digit"], 0)  # where the last match of a kind ended, valid or not

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((kind, start, end))

    for last, (kind, length) in _anchors().iter(text):
        start, after = last + 1 - length, last + 1
        if start < done[kind]:
            continue
        if kind == "digit":
            # Each run of digits is tried once, from its start or from where a longer match has ended.
            done["digit"] = _DIGIT_RUN.match(text, start).end()
            if start >= done["ip"] and (m := _IP.match(text, start)):
                take("ip", *m.span(), all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split(".")))
            if start >= done["card"] and (m := _CARD.match(text, start)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", *m.span(), 13 <= len(digits) <= 19 and luhn(digits))
        elif kind == "email":
            first = start
            while first > done["email"] and _LOCAL.match(text, first - 1):
                first -= 1
            if first < start and (m := _DOMAIN.match(text, after)):
                take("email", first, m.end())
        elif kind == "phone":
            if m := _PHONE.match(text, start):
                take("phone", *m.span(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif kind == "account":
            first = _SEPARATOR.match(text, after).end()
            line_end = text.find("\n", first) % (len(text) + 1)  # the end of the text if there is no other line
            found = ((m.start(1), _account_end(m[1])) for m in _ACCOUNT.finditer(text, first, line_end))
            at, size = next((f for f in found if f[1]), (line_end, 0))
            take("account", at, at + size, size > 0)  # without a number, the rest of the line is done with
        elif m := (_USER if length == 3 else _VALUE).match(text, after):
            take("login", *m.span())
    return [span for kind in KINDS for span in spans[kind]]


def _account_end(text: str) -> int:
    """The longest valid account number that the text begins with; words in capitals may follow it."""
    return next((end for end in range(len(text), 14, -1) if text[end - 1] != " " and valid_iban(text[:end])), 0)


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per document: ``key`` and its ``spans`` (kind, start, end)."""
    prepare_workers(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=["key", "spans"])

    return docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(
        run, "key long, spans array<struct<kind: string, start: long, end: long>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = KINDS[:4]
    return personal_data(read_input(spark, folder, "documents")).select(
        F.col("key").alias("doc_id"),
        *(_count(k) for k in kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def _count(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
