"""Replacement of personal data by surrogates of the same type, format, script and gender.

The key puts all strings of the same shape in a secret circular order, and a string's surrogate is the next one.  So each
has exactly one surrogate, never itself, and no two share one: equal entities stay equal and different ones stay
different in all documents, without a table of entities.  Strings that break a rule which the original keeps, such as a
card number's check digit, are passed over.  A surname that stands alone later in the text gets the surrogate that it has
in the full name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import prod
from pkgutil import get_data

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that may stand for each other: digits, and vowels and consonants of each script.
CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâèéêëîïôöùûüäáíóú", "çñß",
           "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ"]
CLASS_OF = {c: (alphabet, i) for alphabet in CLASSES for i, c in enumerate(alphabet)}
HEX = "0123456789abcdef"

def given_names() -> dict[str, list[str]]:
    """Lists of given names by language and gender; a name that several have is in the first."""
    groups, seen = {}, set()
    for line in (get_data(__package__, "given_names.txt") or b"").decode().splitlines():
        if not line.startswith("#"):
            group, names = line.split(":")
            groups[group] = [n for n in dict.fromkeys(names.split()) if n not in seen]
            seen.update(groups[group])
    return groups


#: A surrogate for a given name comes from the same list.
GIVEN_NAMES = given_names()
POOL_OF = {name: pool for pool in GIVEN_NAMES.values() for name in pool}
#: Names that are words too; alone they are not taken for persons.
WORDS = {name for group, pool in GIVEN_NAMES.items() if group.endswith("word") for name in pool}

CAPITAL, SMALL = "A-ZÀ-ÖØ-ÞА-ЯЁΆ-ΏΑ-Ω", "a-zß-öø-ÿа-яёά-ώ"
PART = rf"[{CAPITAL}](?:[\w-]|['’](?!s\b))*[{SMALL}]"
#: Up to two surnames, with an initial before and particles between.
SURNAMES = rf"(?: [{CAPITAL}]\.)?(?: (?:(?:de|del|la|las|los|du|le|von|van|der|den|zu) ){{0,3}}{PART}){{0,2}}"
NAME = re.compile(rf"\b([{CAPITAL}][{SMALL}]+)(?:-[{CAPITAL}][{SMALL}]+)?\b(?=({SURNAMES}))")
TITLED = re.compile(rf"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Mademoiselle|Mme|Mlle|Señor(?:a|ita)?|Sra?|Don|Doña)\.? ({PART}{SURNAMES})")
INTRODUCED = re.compile(
    rf"\b(?i:my name is|name is|je m['’]appelle|mon nom est|ich hei(?:ß|ss)e|mein name ist|me llamo|mi nombre es|меня зовут"
    rf"|(?:full |last |first )?name:|nom:|nombre:|имя:) ({PART}{SURNAMES})")
EMAIL = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?([^\s\"',;]{6,})")
ACCESS_KEY = re.compile(r"\bA[KS]IA([0-9A-Z]{16})\b")
ADDRESS = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)")
CARD = re.compile(r"(?<![\w.-])(?:\d[ -]?){12,18}\d(?![\w-])")
#: International numbers of 8 to 15 digits; ten digits as in North America; an area code with 0; groups of digits; 9 to 11 digits.
PHONE = re.compile(
    r"(?<![\w.])(?:(?:\+|00(?=[ .-]?[1-9]))(?:[ ./()-]{0,2}\d){8,15}"
    r"|(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,4})(?:[ .-]\d{2,4}){2,5}"
    r"|(?:1[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:\(0\d{1,4}\)|0\d{1,4})[ ./-]{0,3}\d{3,8}(?:[ .-]\d{2,5}){0,3}"
    r"|\d{9,11})(?!\w)")
#: What stands before digits that number a thing and are no telephone's.
THING = re.compile(
    r"(?i)\b(?:order|invoice|ticket|item|article|account|isbn|commande|facture|bestellung|rechnung|artikel|pedido|factura|заказ)"
    r"(?: (?:number|numéro|nummer|número|номер|id|no\.?|nr\.?|n°|№))?[ :#]*$")


def permute(digits: list[int], sizes: list[int], key: bytes) -> list[int]:
    """The next number in a keyed circular order of all numbers with the given sizes of each digit.

    Feistel rounds on a number's two halves give its place in the order, and the same rounds backwards what stands there.
    """
    middle = len(digits) // 2
    halves = [digits[:middle], digits[middle:]]
    bounds = [sizes[:middle], sizes[middle:]]
    limits = [prod(b) for b in bounds]
    values = []
    for half, bound in zip(halves, bounds, strict=True):
        value = 0
        for digit, size in zip(half, bound, strict=True):
            value = value * size + digit
        values.append(value)

    def turned(turn: int, sign: int) -> None:
        this, other = turn % 2, 1 - turn % 2
        seed = b"%d|%d|%r" % (turn, values[other], sizes)
        drawn = int.from_bytes(b"".join(blake2b(seed, key=key, salt=b"%d" % i).digest() for i in range(1 + len(sizes) // 64)))
        values[this] = (values[this] + sign * drawn) % limits[this]

    for turn in range(6):
        turned(turn, 1)
    place = values[0] * limits[1] + values[1] + 1
    values[:] = place // limits[1] % limits[0], place % limits[1]
    for turn in reversed(range(6)):
        turned(turn, -1)
    out = []
    for value, bound in zip(values, bounds, strict=True):
        half = []
        for size in reversed(bound):
            value, digit = divmod(value, size)
            half.append(digit)
        out += half[::-1]
    return out


class Surrogates:
    """Surrogates for strings of each type under one secret key (up to 64 bytes)."""

    def __init__(self, key: bytes):
        self.key, self.next_name = key, {}
        for pool in GIVEN_NAMES.values():
            order = sorted(pool, key=lambda name: blake2b(name.encode(), key=key).digest())
            self.next_name.update(zip(order, order[1:] + order[:1], strict=True))

    def same_shape(self, value: str, kind: str, alphabet: str = "", keeps: Callable[[str], object] = lambda _: 0) -> str:
        """Exchange letters and digits within their classes, or within ``alphabet``; capitals and signs stay in place."""
        low = value.lower() if len(value.lower()) == len(value) else value
        at = [i for i, c in enumerate(low) if c in (alphabet or CLASS_OF)]
        if not at:
            return value
        letters = [alphabet or CLASS_OF[low[i]][0] for i in at]
        key, rule, chars = blake2b(kind.encode(), key=self.key).digest(), keeps(low), list(low)
        digits = [a.index(low[i]) for i, a in zip(at, letters, strict=True)]
        while True:
            digits = permute(digits, [len(a) for a in letters], key)
            for i, a, digit in zip(at, letters, digits, strict=True):
                chars[i] = a[digit]
            if keeps("".join(chars)) == rule:
                return "".join(c.upper() if old.isupper() else c for c, old in zip(chars, value, strict=True))

    def address(self, value: str) -> str:
        parts = [int(p) for p in value.split(".")]
        while True:
            parts = permute(parts, [256] * 4, blake2b(b"address", key=self.key).digest())
            if parts[0] not in (0, 127) and parts[0] < 224 or value.startswith(("0.", "127.")) or int(value.split(".")[0]) >= 224:
                return ".".join(map(str, parts))

    def email(self, value: str) -> str:
        person, host = value.rsplit("@", 1)
        name, end = host.rsplit(".", 1)
        return f"{self.same_shape(person, 'person')}@{self.same_shape(name, 'host')}.{end}"

    def given_name(self, name: str) -> str:
        if "-" in name:
            return "-".join(map(self.given_name, name.split("-")))
        return self.next_name.get(name) or self.same_shape(name, "given name", keeps=lambda n: n.capitalize() in POOL_OF)

    def surname(self, name: str) -> str:
        return self.same_shape(name, "surname")

    def person(self, value: str) -> str:
        first, *rest = value.split(" ")
        if not rest and first not in POOL_OF:
            return self.surname(first)
        return " ".join([self.given_name(first), *(self.surname(r) if r[:1].isupper() else r for r in rest)])


def luhn(number: str) -> bool:
    """Whether the digits end in a right check digit."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def without_overlaps(found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The findings in order of their place; of those that overlap the first counts, and of one start the earlier found."""
    taken, end = [], 0
    order = {span: i for i, span in enumerate(found)}
    for span in sorted(order, key=lambda s: (s[0], order[s])):
        if span[0] >= end:
            taken.append(span)
            end = span[1]
    return taken


def alone(text: str, persons: list[str]) -> Iterator[tuple[int, int, str]]:
    """Where a surname of the persons, of three letters or more, stands in the text as a word."""
    for name in {part for person in persons for part in person.split(" ")[1:] if part[:1].isupper() and len(part) > 2}:
        at = text.find(name)
        while at >= 0:
            end = at + len(name)
            if not (text[at - 1:at].isalnum() or text[end:end + 1].isalnum()):
                yield at, end, "surname"
            at = text.find(name, end)


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and type of the personal data in a text; where findings overlap, the earlier pattern counts."""
    found: list[tuple[int, int, str]] = []
    number = bool(re.search(r"\d", text))
    for kind, pattern, group, worth in (
            ("email", EMAIL, 0, "@" in text), ("secret", SECRET, 1, "=" in text or ":" in text),
            ("access_key", ACCESS_KEY, 1, "IA" in text), ("address", ADDRESS, 0, number), ("card", CARD, 0, number),
            ("phone", PHONE, 0, number), ("person", TITLED, 1, True), ("person", INTRODUCED, 1, True)):
        found += [(*m.span(group), kind) for m in pattern.finditer(text)
                  if kind != "phone" or not m[0].isdigit() or not THING.search(text[max(m.start() - 30, 0):m.start()])] if worth else []
    found += [(m.start(), m.end(2), "person") for m in NAME.finditer(text) if m[1] in POOL_OF and (m[2] or m[1] not in WORDS)]
    taken = without_overlaps(found)
    surnames = list(alone(text, [text[a:b] for a, b, kind in taken if kind == "person"]))
    lone = {span[:2] for span in surnames}  # some are given names too
    return without_overlaps([span for span in taken if span[:2] not in lone] + surnames)


def replace(text: str | None, surrogates: Surrogates) -> tuple[str | None, list[tuple[int, int, str]]]:
    """The text with surrogates, and what was replaced where in the original."""
    spans = entities(text) if text else []
    out, end = [], 0
    for start, stop, kind in spans:
        value = text[start:stop]
        if kind in ("email", "address", "person", "surname"):
            new = getattr(surrogates, kind)(value)
        elif kind == "card":
            new = surrogates.same_shape(value, kind, keeps=luhn)
        elif kind == "secret" and not set(value) - set(HEX):
            new = surrogates.same_shape(value, kind, HEX)
        elif kind == "access_key":
            new = surrogates.same_shape(value, kind, "0123456789abcdefghijklmnopqrstuvwxyz").upper()
        else:
            new = surrogates.same_shape(value, kind)
        out += [text[end:start], new]
        end = stop
    return ("".join(out) + text[end:] if spans else text), spans


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns, with surrogates in ``text`` and a last column ``_entities``: type, start and end of each.

    Null and empty texts stay as they are.  ``n_chars``, where there is one, is set to the new length.
    """
    @F.pandas_udf("text string, entities array<struct<type:string,start:int,end:int>>")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        surrogates = Surrogates(key)
        done = [replace(t, surrogates) for t in texts]
        return pd.DataFrame({"text": [t for t, _ in done],
                             "entities": [[{"type": k, "start": a, "end": b} for a, b, k in spans] for _, spans in done]})

    out = documents.withColumn("_new", replaced("text")).withColumn("text", F.col("_new.text"))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return out.withColumn("_entities", F.col("_new.entities")).drop("_new")
