"""Format-preserving pseudonyms for personal data in texts.

Validated values (payment cards, bank accounts, phone numbers, IP addresses, social
security numbers, dates, e-mail names, access keys) are replaced by others of the same
format with a keyed Feistel permutation. Digits are those of ASCII. Under one key, equal values get
equal pseudonyms in every document and different values different ones, so records
stay linked while the values are hidden. A pseudonym passes the same validation as
the value. Numbers that fail it, such as order numbers without a card's check
digit, are left alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
import secrets
import unicodedata
from functools import lru_cache
from math import prod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlake.llm.tables import share, table

ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # 1900 to 2099

# Accents and vowel signs that are characters of their own belong to the letter before them.
MARKS = "".join(c for c in map(chr, range(0x300, 0xFFFF)) if unicodedata.category(c)[0] == "M")

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
_MONTH = f"(?i:{'|'.join(m if len(m) < 4 else f'{m[:3]}(?:{m[3:]})?' for m in MONTHS)})"

# One value of each kind; every quantifier is bounded or possessive, so scans take linear time.
PATTERN = re.compile(r"""
    (?P<email>(?<![\wMARKS.%+-])[\wMARKS.%+-]++(?=@[\wMARKS-]++(?:\.[\wMARKS-]++)+))
  | (?P<secret>(?<!\w)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?!\w))
  | (?P<token>(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}+)(?!\w))
  | (?P<iban>(?<!\w)[A-Z]{2}[0-9]{2}(?:[ ]?[0-9A-Z]{4}){2,7}(?:[ ]?[0-9A-Z]{1,3})?(?!\w))
  | (?P<phone>(?<!\w)\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)
             |(?<![\w+])\+(?:[0-9]{8,15}|[0-9]{1,3}(?:[ .-]\(?[0-9]{1,4}\)?){2,5})(?!\w))
  | (?P<ssn>(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-]))
  | (?P<ip>(?<![\w.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?\w))
  | (?P<ipv6>(?<![\w:.])(?=[0-9A-Fa-f]{0,4}:)[0-9A-Fa-f:]{7,39}+(?![\w:]))
  | (?P<date>(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4}
             |[0-9]{1,2}[ ]MONTH,?[ ][0-9]{4}|MONTH[ ][0-9]{1,2},?[ ][0-9]{4})(?![\w/-]))
  | (?P<card>(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}(?:[ ][0-9]{4}){3})(?!\w))
""".replace("MARKS", MARKS).replace("MONTH", _MONTH), re.VERBOSE)


def permute(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all lists whose i-th symbol is below sizes[i].

    Rounds add a keyed function of one half to the other half.
    """
    half = len(sizes) // 2
    parts = [symbols[:half], symbols[half:]]
    ranges = [sizes[:half], sizes[half:]]
    if not half:
        parts, ranges = [[0], symbols], [[1], sizes]
    for r in range(ROUNDS):
        mine, other = r % 2, 1 - r % 2
        seed = f"{sizes}{r}{parts[other]}".encode()
        add = int.from_bytes(hashlib.blake2b(seed, key=key, digest_size=32).digest(), "big")
        n = 0
        for s, size in zip(parts[mine], ranges[mine]):
            n = n * size + s
        n = (n + add) % prod(ranges[mine])
        for i in range(len(ranges[mine]) - 1, -1, -1):
            n, s = divmod(n, ranges[mine][i])
            parts[mine] = [*parts[mine][:i], s, *parts[mine][i + 1:]]
    return parts[1] if not half else parts[0] + parts[1]


def _walk(symbols, sizes, key, valid):
    """The next valid list on the permutation's cycle: a permutation of the valid lists."""
    while True:
        symbols = permute(symbols, sizes, key)
        if valid(symbols):
            return symbols


def passes_luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _valid_ssn(d: list[int]) -> bool:
    area, group, serial = d[0] * 100 + d[1] * 10 + d[2], d[3] * 10 + d[4], d[5:]
    return area not in (0, 666) and area < 900 and group > 0 and any(serial)


_CLASSES = ((48, 10), (97, 26), (65, 26))  # digits, a-z, A-Z: first code and size


def _characters(value: str, key: bytes, valid=lambda _: True, classes=_CLASSES) -> str | None:
    """``value`` with its letters and digits permuted, each within its class."""
    at = [(i, first, size) for i, c in enumerate(value) for first, size in classes
          if first <= ord(c) < first + size]
    symbols = [ord(value[i]) - first for i, first, _ in at]
    if not at or not valid(symbols):
        return None
    out = list(value)
    for (i, first, _), s in zip(at, _walk(symbols, [size for *_, size in at], key, valid)):
        out[i] = chr(first + s)
    return "".join(out)


@lru_cache(maxsize=10_000)
def _alphabet(c: str) -> str:
    """The characters of the same kind, such as small letters, among the 256 around ``c``."""
    first = ord(c) & ~0xFF
    return "".join(o for o in map(chr, range(max(first, 128), first + 256))
                   if unicodedata.category(o) == unicodedata.category(c))


def _email(value: str, key: bytes) -> str:
    """``value`` with its ASCII letters and digits permuted, and all others if it has any."""
    at = [i for i, c in enumerate(value) if ord(c) > 127]
    if not at:
        return _characters(value, key)
    out = list(_characters(value, key) or value)
    alphabets = [_alphabet(value[i]) for i in at]
    new = permute([a.index(value[i]) for i, a in zip(at, alphabets)], list(map(len, alphabets)), key)
    for i, a, s in zip(at, alphabets, new):
        out[i] = a[s]
    return "".join(out)


def _date(value: str, key: bytes) -> str | None:
    """Another date, written like ``value``; a date has one pseudonym in all its forms.

    Numbers with the year last have the day first, unless only the month can be. Days over 12
    get days over 12, so the pseudonym is read in the same order.
    """
    parts = re.findall("[0-9]+|[A-Za-z]+", value)
    order = "ymd" if len(parts[0]) == 4 and parts[0].isdigit() else "mdy" if (
        parts[0].isalpha() or parts[1].isdigit() and int(parts[1]) > 12) else "dmy"
    month = next((i for i, m in enumerate(MONTHS, 1) for p in parts if p[:3].title() == m[:3]), None)
    number = {o: month if p.isalpha() else int(p) for o, p in zip(order, parts)}
    try:
        day = dt.date(number["y"], number["m"], number["d"])
    except ValueError:
        return None
    n = day.toordinal() - FIRST_DAY
    if not 0 <= n < DAYS:
        return None

    def valid(d):
        n = d[0] * 271 + d[1]
        return n < DAYS and (dt.date.fromordinal(FIRST_DAY + n).day > 12) == (day.day > 12)

    a, b = _walk([n // 271, n % 271], [270, 271], key, valid)
    new = dt.date.fromordinal(FIRST_DAY + a * 271 + b)
    name = MONTHS[new.month - 1]
    text = {"y": f"{new.year}", "d": f"{new.day:02}" if month is None else f"{new.day}",
            "m": f"{new.month:02}"}
    if month is not None:
        written = next(p for p in parts if p.isalpha())
        text["m"] = name if len(written) > 3 else name[:3]
    new_parts = iter([text[o] for o in order])
    return re.sub("[0-9]+|[A-Za-z]+", lambda _: next(new_parts), value)


def _iban(value: str, key: bytes) -> str | None:
    """Another account of the same country, with its own check digits."""
    def remainder(account: str, head: str) -> int:
        return int("".join(str(int(c, 36)) for c in account.replace(" ", "") + head)) % 97

    if remainder(value[4:], value[:4]) != 1:
        return None
    account = _characters(value[4:], key) or value[4:]
    return f"{value[:2]}{98 - remainder(account, value[:2] + '00'):02}{account}"


def _ipv6(value: str, key: bytes) -> str | None:
    try:
        n = int(ipaddress.IPv6Address(value))
    except ValueError:
        return None
    new = permute([n >> 16 * i & 0xFFFF for i in range(8)], [1 << 16] * 8, key)
    return str(ipaddress.IPv6Address(sum(s << 16 * i for i, s in enumerate(new))))


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None when it fails the validation of its kind."""
    key = hashlib.blake2b(kind.encode(), key=key[:64], digest_size=32).digest()
    if kind == "card":
        return _characters(value, key, passes_luhn)
    if kind == "ssn":
        return _characters(value, key, _valid_ssn)
    if kind == "date":
        return _date(value, key)
    if kind == "ip":
        octets = list(map(int, value.split(".")))
        return ".".join(map(str, permute(octets, [256] * 4, key))) if max(octets) < 256 else None
    if kind == "secret":
        digits = "0123456789abcdef" if value == value.lower() else "0123456789ABCDEF"
        pieces = [value[i:i + 64] for i in range(0, len(value), 64)]
        return "".join(digits[s] for piece in pieces for s in permute(
            [digits.index(c) for c in piece], [16] * len(piece), key))
    if kind == "token":  # what it begins with tells its kind
        pieces = [value[i:i + 64] for i in range(4, len(value), 64)]
        return value[:4] + "".join(_characters(piece, key) for piece in pieces)
    if kind == "phone":  # no number begins with 0 behind a plus
        return _characters(value, key, lambda d: value[0] != "+" or d[0] > 0)
    if kind in ("email", "iban", "ipv6"):
        return {"email": _email, "iban": _iban, "ipv6": _ipv6}[kind](value, key)
    return _characters(value, key)


def replace_values(text: str, key: bytes) -> tuple[str, list[dict]]:
    """(text with pseudonyms, what was replaced: kind, start and length in the new text)."""
    out, found, last, size = [], [], 0, 0
    for m in PATTERN.finditer(text):
        new = pseudonym(m.lastgroup, m[0], key)
        if new is None:
            continue
        out += [text[last:m.start()], new]
        size += m.start() - last
        found.append({"kind": m.lastgroup,
                      "start": size, "length": len(new)})
        size += len(new)
        last = m.end()
    return ("".join([*out, text[last:]]), found) if found else (text, found)


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text", replaced: str = "replaced"
                 ) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and a column saying where.

    ``key`` (at least 16 bytes, kept secret) decides the pseudonyms. Null texts stay null.
    The column ``replaced`` takes the place of any so named.
    """
    docs = docs.drop(replaced)
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                               ("length", pa.int32())]))

    shared = share(docs.sparkSession, key)

    def replace(batches):
        key = shared.value
        for batch in batches:
            column = batch.column(text)
            texts, found = column.to_pylist(), [[] for _ in range(len(column))]
            some = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False)
            for i in pc.indices_nonzero(some).to_pylist():
                texts[i], found[i] = replace_values(texts[i], key)
            at = batch.schema.get_field_index(text)
            columns = [*batch.columns[:at], pa.array(texts, column.type), *batch.columns[at + 1:]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)],
                                             names=[*batch.schema.names, replaced])

    spans = T.StructType.fromDDL(f"`{replaced}` array<struct<kind:string,start:int,length:int>>")
    return docs.mapInArrow(replace, T.StructType([*docs.schema.fields, *spans.fields]))


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None
                            ) -> DataFrame:
    """Every document with its personal data under pseudonyms; a new random key unless given."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, key or secrets.token_bytes(32))
