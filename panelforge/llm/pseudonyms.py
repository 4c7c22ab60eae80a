"""Format-preserving pseudonyms for personal numbers, dates, addresses and keys found in text.

Every value is found by its format and, where the format has rules, validated:
card numbers and IBANs by their check digits, dates by the calendar, IP
addresses by their range. It is then replaced by a value of the same format
that a keyed Feistel permutation picks. Separators, length and validity stay,
different values get different pseudonyms, and equal values get equal ones in
every document, so records that share a number remain linked. Without the key
a pseudonym cannot be traced back. Jobs take it from the setting
``spark.panelforge.pseudonym.key``; runs that should link to each other need the
same one. Where it is unset, each run draws a key of its own.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.common import documents, free_name, ship

KEY_SETTING = "spark.panelforge.pseudonym.key"
ROUNDS = 8
BLOCK = 64  # characters permuted at once; longer values take several blocks

# The countries of each IBAN length; a word after the number is no part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBANS = "|".join(rf"(?:{codes})\d\d(?:[ ]?[A-Z0-9]){{{n - 4}}}\b" for n, codes in IBAN_COUNTRIES.items())
COUNTRY_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

NUMBERS = re.compile(rf"(?P<iban>\b(?=[A-Z]{{2}}\d\d)(?:{IBANS}" r"""
  | [A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b))
  | (?<![\d.])(?P<date>\d{4}(?:-\d{1,2}-|/\d{1,2}/|\.\d{1,2}\.)\d{1,2}
      | \d{1,2}(?:[/.]\d{1,2}[/.]|-\d{1,2}-|\.[ ]\d{1,2}\.[ ])\d{4})(?![\d])
  | (?<![\d.])(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?!\.?\d)
  | (?<!\d)(?P<card>\d{4}([ -]?)\d{4}\5\d{4}\5\d{1,4}|\d{13,19}|3\d{3}([ -])\d{6}\6\d{5})(?!\d)
  | (?<!\d)(?P<national>\d{3}-\d{2}-\d{4})(?!\d)
  | (?P<phone>\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}
      | (?:\+|(?<![\d.,])00)[1-9](?:(?![ ](?:\d{4}[/.-]\d\d?[/.-]\d|\d\d?[/.-]\d\d?[/.-]\d{4}))[ ./()-]{0,3}\d){6,14}
      | (?<![\d.,])0[1-9](?:(?:[ ]\d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})
      | (?<![\d.,])[6-9]\d\d(?:[ ]\d\d){3}
      | (?:\(0\d{1,4}\)|(?<![\d.,])0\d{2,4}(?=[ /-]))[ ]?[/-]?[ ]?(?:\d{5,8}|\d{2,4}(?:(?![ ](?:\d{4}[/.-]\d\d?[/.-]\d|\d\d?[/.-]\d\d?[/.-]\d{4}))[ -]\d{2,4}){1,3})
      | (?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|(?<!\d)\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}|\+\d{8,15})(?!\d)
""", re.VERBOSE)
EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]+)@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"[0-9A-Fa-f]{32,}")
DIGITS = re.compile(r"[0-9]+")
NEAR = 10  # no format has more characters than this between two of its digits, or outside its first and last
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
LOWER = "abcdefghijklmnopqrstuvwxyz"


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1: a Feistel network on an even number of bits, walked until inside."""
    half = max((size - 1).bit_length() + 1, 2) // 2
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            said = hashlib.blake2b(f"{kind}:{size}:{turn}:{right}".encode(), key=key[:64], digest_size=half // 8 + 1).digest()
            left, right = right, left ^ (int.from_bytes(said, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in text)


def _permuted_digits(digits: str, key: bytes, kind: str) -> str:
    return str(permuted(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))


def luhn_digit(digits: str) -> int:
    """The check digit that belongs after these digits."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _iban_rest(code: str) -> int:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    if int(digits[-1]) == luhn_digit(digits[:-1]):
        body = _permuted_digits(digits[:-1], key, "card")
        return _refill(text, body + str(luhn_digit(body)))
    return _refill(text, _permuted_digits(digits, key, "number"))


def _iban(text: str, key: bytes) -> str | None:
    code = text.replace(" ", "")
    if _iban_rest(code) != 1:
        return None
    digits = "".join(c for c in code[4:] if c.isdigit())
    body = _refill(code[4:], _permuted_digits(digits, key, "iban")) if digits else code[4:]
    code = f"{code[:2]}{98 - _iban_rest(code[:2] + '00' + body):02d}{body}"
    fresh = iter(code)
    return "".join(" " if c == " " else next(fresh) for c in text)


def _date(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in re.split(r"\D+", text)]
    orders = [(0, 1, 2)] if text[:4].isdigit() else [(2, 1, 0), (2, 0, 1)]
    for year, month, day in orders:
        try:
            found = dt.date(parts[year], parts[month], parts[day]).toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= found <= LAST_DAY:
            new = dt.date.fromordinal(FIRST_DAY + permuted(found - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
            values = {year: f"{new.year:04d}", month: f"{new.month:02d}", day: f"{new.day:02d}"}
            marks = re.findall(r"\D+", text)
            return f"{values[0]}{marks[0]}{values[1]}{marks[1]}{values[2]}"
    return None


def _ip(text: str, key: bytes) -> str | None:
    octets = [int(p) for p in text.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(octets), "big"), 2**32, key, "ip").to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str | None:
    """Country code and leading zeros stay, so all ways to write a number stay linked."""
    digits = re.sub(r"\D", "", text)
    abroad = 0 if text[0] == "+" else 2 if digits.startswith("00") else None
    if not 7 <= len(digits) - (abroad or 0) <= 15:
        return None
    if abroad is not None:
        kept = COUNTRY_CODE.match(digits, abroad).end()
    else:
        kept = 0 if digits[0] == "0" else max(len(digits) - 10, 0)
    own = digits[kept:].lstrip("0")
    if not own:
        return None
    least = 10 ** (len(own) - 1)
    return _refill(text, digits[:-len(own)] + str(least + permuted(int(own) - least, 9 * least, key, "phone")))


def _letters(text: str, key: bytes, alphabet: str, kind: str) -> str:
    """Permutes the characters of ``alphabet`` in a text among themselves, a block at a time.

    A block's permutation depends on the blocks before it, so equal blocks of a
    long value do not show.
    """
    out = list(text)
    places = [i for i, c in enumerate(text) if c in alphabet]
    for block in (places[i:i + BLOCK] for i in range(0, len(places), BLOCK)):
        value = 0
        for i in block:
            value = value * len(alphabet) + alphabet.index(text[i])
        new = permuted(value, len(alphabet) ** len(block), key, kind)
        for i in reversed(block):
            new, at = divmod(new, len(alphabet))
            out[i] = alphabet[at]
        kind = hashlib.blake2b(f"{kind}:{value}".encode(), key=key[:64], digest_size=16).hexdigest()
    return "".join(out)


FORMATS = {"iban": _iban, "date": _date, "ip": _ip, "card": _card, "phone": _phone,
           "national": lambda text, key: _refill(text, _permuted_digits(re.sub(r"\D", "", text), key, "national"))}


def _near_digits(text: str) -> Iterator[tuple[int, int]]:
    """The stretches of a text around its digits; only they can hold one of the number formats."""
    start = end = -NEAR
    for m in DIGITS.finditer(text):
        if m.start() - end > NEAR:
            if end > 0:
                yield max(start - NEAR, 0), end + NEAR
            start = m.start()
        end = m.end()
    if end > 0:
        yield max(start - NEAR, 0), end + NEAR


def _apart(matches: Iterable[re.Match], taken: list[tuple]) -> Iterator[re.Match]:
    """The matches that overlap no taken span and no match before them; both lists are in order."""
    at = end = 0
    for m in matches:
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if m.start() >= end and (at == len(taken) or m.end() <= taken[at][0]):
            end = m.end()
            yield m


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with every personal value replaced, and the replaced spans as ``start``, ``end``, ``kind``.

    Offsets count code points of the given text. Only dates and IP addresses
    can change their length, since a day or an octet has one to three digits.
    Values may have any length and number: the work grows in proportion.
    """
    found: list[tuple[int, int, str, str]] = []
    if "@" in text:
        for m in EMAIL.finditer(text):
            found.append((m.start(1), m.end(1), "email", _letters(m[1].lower(), key, LOWER + "0123456789", "email")))
    for m in list(_apart(SECRET.finditer(text), found)):
        around = text[max(m.start() - 1, 0):m.start()] + text[m.end():m.end() + 1]
        if around.isalnum() or m[0] not in (m[0].lower(), m[0].upper()):
            continue
        alphabet = "0123456789ABCDEF" if m[0].upper() == m[0] else "0123456789abcdef"
        found.append((m.start(), m.end(), "secret", _letters(m[0], key, alphabet, "secret")))
    found.sort()
    numbers = chain.from_iterable(NUMBERS.finditer(text, a, b) for a, b in _near_digits(text))
    for m in list(_apart(numbers, found)):
        new = FORMATS[m.lastgroup](m[0], key)
        if new is not None:
            found.append((m.start(), m.end(), m.lastgroup, new))
    found.sort()
    parts, at = [], 0
    for start, end, _, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), [{"start": a, "end": b, "kind": k} for a, b, k, _ in found]


def job_key(spark: SparkSession) -> bytes:
    """The key in the job's settings, or a new random one."""
    given = spark.conf.get(KEY_SETTING, None)
    return given.encode() if given else secrets.token_bytes(32)


def pseudonymise_documents(docs: DataFrame, key: bytes | None = None) -> tuple[DataFrame, str]:
    """Every row of ``docs`` with its text pseudonymised, and a column of replaced spans, whose name is returned too.

    Null and empty texts stay as they are, with no spans. All other columns
    are passed through. Without ``key``, the job's own is used.
    """
    key = key or job_key(docs.sparkSession)
    name = free_name(docs, "replaced")
    schema = docs.withColumn(name, F.lit(None).cast("array<struct<start:int,end:int,kind:string>>")).schema
    at = docs.columns.index("text")
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, []) if t is None else pseudonymise(t, key) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([s for _, s in done], spans)], names=[*batch.schema.names, name])

    return docs.mapInArrow(replaced, schema), name


def hide_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``docs`` with pseudonymised texts and otherwise unchanged columns."""
    return pseudonymise_documents(docs, key)[0].select(*docs.columns)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, pseudonymised ``text`` and the ``replaced`` spans of every document."""
    rows, name = pseudonymise_documents(documents(spark, tables_dir).select("doc_id", "text"))
    return rows.select("doc_id", "text", F.col(name).alias("replaced"))


ship(__name__)
