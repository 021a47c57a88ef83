"""Replace private data in texts by surrogates of the same kind and format.

Found are e-mail addresses, phone and social security numbers, valid card and account numbers, network
addresses, access keys, passwords and tokens, and names of persons. A name is a known given name before a
capitalised word, a capitalised word after a title, or capitalised words where somebody is introduced,
addressed or signs ("my name is", "Dear", "Regards,") or stands before an e-mail address. Later
mentions of a surname in the same text count as well.

Every mention of a value, in any text, gets the same surrogate, and two values never share one. A
surrogate could still equal a value that really occurs somewhere. Spark checks this over all texts and
gives such a value another surrogate, one that neither occurs nor is in use. Where ``SAME_FORMAT`` tries
find none, the format gets longer. Given names are exempt: they are swapped within their list.

Repeated rows get equal texts. Very long texts are searched as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemeter.llm.shared import Workspace, read_table
from tonemeter.llm.surrogates import GIVEN_NAMES, is_account_number, is_card_number, longer_surrogate, surrogate

#: Tries for a free surrogate of the same format; after these, each adds a character.
SAME_FORMAT = 8

_DIGIT = re.compile(r"\d")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_NUMBERS = re.compile(
    rf"(?<![\w.])(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})(?![\w]|\.\d)"
    r"|(?<![\w.+])(?P<card>[3-6]\d{3}(?:[ -]?\d){9,15})(?!\w)"
    r"|(?<![\w:])(?P<ipv6>(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\w:])"
    r"|(?<!\w)(?P<account>[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)(?!\w)"
    r"|(?<![\w.-])(?P<phone>\d{3}-\d{2}-\d{4}(?!-)|\+\d{1,3}[ .-]?\(?\d(?:[ ().-]{0,2}\d){6,12}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)"
)
_EMAIL = re.compile(r"(?<![\w.+%-])(?P<email>[\w+%-]+(?:\.[\w+%-]+)*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})")
_SECRET = re.compile(
    r"(?P<secret>(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
    r"|(?<=[Pp]assword=)[^\s\"'&,;]{6,}|(?<=PASSWORD=)[^\s\"'&,;!]{6,}"
    r"|(?<=[Tt]oken = \")[^\s\"]{8,}|(?<=[Tt]oken=)[^\s\"'&,;]{8,}"
    r"|(?<!\w)(?:sk|ghp|xoxb)[-_][0-9A-Za-z-]{16,}"
    r"|(?<!\w)(?=[0-9a-fA-F]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?!\w))"
)
#: A value after a name that says it is secret, however the two are joined.
_LABELLED = re.compile(
    r"(?i:pass(?:word|wd|phrase)|pwd|(?:api|secret|access|private)[_ -]?key|(?:access|auth|bearer)[_ -]?token|client[_ -]?secret)"
    r"[\"']?\s*[:=]\s*[\"']?(?P<secret>[^\s\"'&,;<>]{5,}[^\s\"'&,;<>.!?)])"
)
#: Every secret without a digit holds one of these.
_SECRET_MARKS = ("assword=", "PASSWORD=", "oken=", 'oken = "', "AKIA", "sk-", "sk_", "ghp-", "ghp_", "xoxb-", "xoxb_")
_KNOWN = frozenset(name for names in GIVEN_NAMES for name in names)
#: What a number must meet to be of its kind. Addresses of zeros and 255 only are masks.
_CHECKS = {"card": is_card_number, "account": is_account_number, "ip": lambda value: any(0 < int(part) < 255 for part in value.split("."))}
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
_CAPITALISED = r"[^\W\d_a-zà-ÿа-яα-ω][^\W\d_]+(?:-[^\W\d_]+)?"
_PERSON = re.compile(
    rf"\b(?:(?:{'|'.join(_TITLES)})\.? (?P<titled>{_CAPITALISED})|(?P<given>{'|'.join(n for names in GIVEN_NAMES for n in names)}) (?P<surname>{_CAPITALISED}))\b"
)
_INTRODUCED = re.compile(
    r"(?:\b(?:[Mm]y name is|[Nn]amed|[Ss]igned by|[Ww]ritten by|Dear|Regards,|Sincerely,|Ich heiße|[Mm]ein Name ist|Je m'appelle|[Mm]on nom est|Me llamo|[Mm]i nombre es)\s+"
    rf"(?P<introduced>{_CAPITALISED}(?: {_CAPITALISED}){{0,2}})|\b(?P<addressed>{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}),? [(<]?(?=[\w.+%-]+@))"
)
#: Every introduction holds one of these.
_INTRODUCTIONS = ("name is", "amed", "igned by", "ritten by", "Dear", "Regards,", "Sincerely,", "heiße", "Name ist", "appelle", "nom est", "llamo", "nombre es", "@")


def find_private(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all private values in a text, in order and without overlaps."""
    spans: list[tuple[int, int, str]] = []

    def add(pattern: re.Pattern) -> None:
        spans.extend((*match.span(kind), kind) for match in pattern.finditer(text) for kind in [match.lastgroup] if kind)

    if "@" in text:
        add(_EMAIL)
    has_digit = _DIGIT.search(text)
    if has_digit:
        add(_NUMBERS)
        spans = [span for span in spans if _CHECKS.get(span[2], bool)(text[span[0] : span[1]])]
    if has_digit or any(mark in text for mark in _SECRET_MARKS):
        add(_SECRET)
    if ":" in text or "=" in text:
        add(_LABELLED)
    people = list(_PERSON.finditer(text))
    given = {match["given"] for match in people}
    introduced = [match[match.lastgroup].split() for match in _INTRODUCED.finditer(text)] if any(mark in text for mark in _INTRODUCTIONS) else []
    if people or introduced:
        surnames = {match["titled"] or match["surname"] for match in people}
        surnames |= {name for names in introduced for name in names if name not in given and name not in _KNOWN}
        spans.extend((*match.span("given"), "given") for match in people if match["given"])
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(surnames)))})\b")
        spans.extend((*match.span(), "surname") for match in again.finditer(text))
    found: list[tuple[int, int, str]] = []
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not found or span[0] >= found[-1][1]:
            found.append(span)
    return found


def replace_private(text: str, key: bytes, others: dict[str, str]) -> tuple[str, int]:
    """The text with surrogates, and how many values were replaced. ``others`` has surrogates that differ from the usual ones."""
    pieces, place, spans = [], 0, find_private(text)
    for start, end, kind in spans:
        value = text[start:end]
        pieces += [text[place:start], others.get(value) or surrogate(kind, value, key)]
        place = end
    return "".join([*pieces, text[place:]]), len(spans)


def _mentions(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (row_id.as_py(), kind, value, surrogate(kind, value, key))
                for row_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                if text.is_valid
                for kind, value in sorted({(kind, str(text)[start:end]) for start, end, kind in find_private(str(text))})
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "kind", "value", "other"])

    return read


def _retry(key: bytes, more: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Surrogates under another key, ``more`` characters longer than usual."""
    other = surrogate if not more else lambda kind, value, key: longer_surrogate(kind, value, key, more)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, values = batch.column("kind"), batch.column("value")
            others = [other(kind.as_py(), value.as_py(), key) for kind, value in zip(kinds, values, strict=True)]
            yield pa.RecordBatch.from_arrays([kinds, values, pa.array(others, pa.string())], ["kind", "value", "other"])

    return read


def _replaced(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                replace_private(text.as_py(), key, dict(others.as_py() or ())) if text.is_valid else (None, 0)
                for text, others in zip(batch.column("text"), batch.column("_others"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array([t for t, _ in results], pa.string()), pa.array([n for _, n in results], pa.int64())],
                ["_row", "text", "n_replaced"],
            )

    return read


def _free_surrogates(mentions: DataFrame, space: Workspace, key: bytes) -> DataFrame:
    """``kind, value, other`` for the values whose usual surrogate really occurs; ``other`` is a free one."""
    first = space.save(mentions.where("kind <> 'given'").select("kind", "value", "other").distinct(), "values")
    values = first.select(F.col("value").alias("used"))
    used = values.union(first.select("other"))
    clashing = first.join(values, F.col("other") == F.col("used"), "left_semi").select("kind", "value")
    free = first.where("false")
    for turn in count():
        clashing = space.save(clashing, f"clashing-{turn}")
        if clashing.isEmpty():
            break
        tries = clashing.mapInArrow(_retry(key + bytes([turn % 255 + 1]), max(0, turn + 1 - SAME_FORMAT)), "kind string, value string, other string")
        found = tries.join(used, F.col("other") == F.col("used"), "left_anti").groupBy("other").agg(F.min(F.struct("kind", "value")).alias("first"))
        found = space.save(found.select("first.kind", "first.value", "other"), f"free-{turn}")
        free, used = free.union(found), used.union(found.select("other"))
        clashing = clashing.join(found.select("kind", "value"), ["kind", "value"], "left_anti")
    return free


def replace_private_data(documents: DataFrame, space: Workspace, key: bytes, number: str = "n_replaced") -> DataFrame:
    """``documents`` (``doc_id``, ``text`` and any others) with surrogates in ``text``, and their number in column ``number``.

    A null text stays null. The same key gives the same surrogates in every run over the same texts.
    """
    found = documents.select("doc_id", "text").mapInArrow(_mentions(key), "doc_id long, kind string, value string, other string")
    mentions = space.save(found, "mentions")
    changed = _free_surrogates(mentions, space, key)
    others = mentions.select("doc_id", "kind", "value").join(changed, ["kind", "value"]).groupBy(F.col("doc_id").alias("_id"))
    others = space.save(others.agg(F.map_from_entries(F.collect_set(F.struct("value", "other"))).alias("_others")), "others")
    others_kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("text", number)]
    rows = documents.select(F.struct(*others_kept).alias("_row"), "text")
    rows = rows.join(others, F.col("_row.doc_id") == F.col("_id"), "left").select("_row", "text", "_others")
    schema = rows.select("_row", "text").schema.add("n_replaced", "long")
    return rows.mapInArrow(_replaced(key), schema).select("_row.*", "text", F.col("n_replaced").alias(number))


def without_private_data(documents: DataFrame, space: Workspace, key: bytes = b"documents") -> DataFrame:
    """The documents with surrogates in their texts, and all their columns. ``n_chars``, if there, is counted anew."""
    replaced = replace_private_data(documents, space, key, "_".join(["n_replaced", *documents.columns]))
    if "n_chars" in documents.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return replaced.select(*[F.col(f"`{name}`") for name in documents.columns])


def documents_without_private_data(spark: SparkSession, folder: str, key: bytes = b"documents") -> DataFrame:
    """Every document with its private data replaced, and the number of replacements."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_private_data(documents, Workspace(spark, "private-data"), key)
