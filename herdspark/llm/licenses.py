"""Licence scan: which licences a text names, where, and how freely they let it be reused.

One Aho-Corasick automaton finds notice phrases and SPDX identifier tags in a single pass over each
text. The expression after a tag (``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)``) is turned
into postfix order by a shunting-yard parser and evaluated: ``OR`` leaves the choice to the reader
and takes the freer side, ``AND`` binds to both and takes the stricter one, ``WITH`` relaxes a
licence by its exception.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Notice phrases, as words in lower case, with the label of the licence.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: More phrases; their labels are added to those of NOTICES.
MORE_NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}

#: How freely a text under the licence can be reused; the longest matching beginning of a label counts.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc-by": 0.9,
    "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_LICENCE = 0.1
EXCEPTION_RELIEF = 0.2

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TAG = re.compile(r"spdx-license-identifier\s*:?\s*", re.IGNORECASE)
#: An expression ends with its line, or where another tag begins.
TOKEN = re.compile(r"(?P<end>[\r\n]|spdx-license-identifier)|[()]|[A-Za-z0-9.+:-]+", re.IGNORECASE)
CLOSING = ".:-"
TAG_WORDS = "spdx license identifier"
SEPARATORS = bytes(x + 32 if 65 <= x <= 90 else 32 if x < 128 and not chr(x).isalnum() else x for x in range(256))

SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def label_of(identifier: str) -> str:
    """An SPDX identifier as a label: lower case, without ``-only``, ``-or-later``, ``+`` and ``.0``."""
    return re.sub(r"(-only|-or-later|\+)$", "", identifier.lower()).removesuffix(".0")


def freedom_of(label: str) -> float:
    known = [name for name in FREEDOM if label.startswith(name)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_LICENCE


def goes_on(text: str, operator: re.Match) -> bool:
    """Whether the word is an operator and not prose, as in ``MIT and the text goes on``."""
    after = TOKEN.search(text, operator.end())
    word = after[0].rstrip(CLOSING) if after else ""
    return operator[0].isupper() or bool(word) and not after["end"] and not (word.isalpha() and word.islower() and word not in FREEDOM)


def postfix(text: str, start: int = 0) -> list[str]:
    """The tokens, in postfix order, of the expression that begins at ``start``. It ends where it is complete
    and neither an operator nor the bracket that closes it follows. ValueError where it never is."""
    output: list[str] = []
    waiting: list[str] = []
    opened, complete = 0, False
    for found in TOKEN.finditer(text, start):
        token = found[0].rstrip(CLOSING)
        rank = PRECEDENCE.get(token.lower())
        if found["end"] or not token or complete and not (goes_on(text, found) if rank else token == ")" and opened):
            break
        if not complete and (rank or token == ")"):
            raise ValueError(f"nothing stands before {token}")
        if token == "(":
            waiting.append(token)
            opened += 1
        elif token == ")":
            while waiting[-1] != "(":
                output.append(waiting.pop())
            waiting.pop()
            opened -= 1
        elif rank:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= rank:
                output.append(waiting.pop())
            waiting.append(token.lower())
        else:
            output.append(token)
        complete = not rank and token != "("
    if opened:
        raise ValueError("a bracket isn't closed")
    return output + waiting[::-1]


def evaluate(text: str, start: int = 0) -> tuple[float, set[str]]:
    """How freely the expression at ``start`` lets a text be reused, and the labels of its licences.

    ValueError where it isn't a whole expression."""
    values: list[tuple[float, set[str]]] = []
    for token in postfix(text, start):
        if token not in PRECEDENCE:
            values.append((freedom_of(label_of(token)), {label_of(token)}))
            continue
        if len(values) < 2:
            raise ValueError(f"{token} lacks a side")
        (right, right_labels), (left, left_labels) = values.pop(), values.pop()
        if token == "with":
            values.append((min(1.0, left + EXCEPTION_RELIEF), left_labels))
        else:
            values.append(((max if token == "or" else min)(left, right), left_labels | right_labels))
    if len(values) != 1:
        raise ValueError("not one expression")
    return values[0]


def automaton(notices: Mapping[str, str], more: Mapping[str, str]) -> ahocorasick.Automaton:
    """Finds phrases between spaces; a hit says (is a base phrase, label, length)."""
    found = ahocorasick.Automaton()
    for phrase, label in {**more, TAG_WORDS: "", **notices}.items():
        found.add_word(f" {phrase} ", (phrase in notices, label, len(phrase) + 2))
    found.make_automaton()
    return found


def scan_text(text: bytes, phrases: ahocorasick.Automaton) -> tuple:
    """One row of SCHEMA."""
    words = text.translate(SEPARATORS).split()
    flat = (b" " + b" ".join(words) + b" ").decode("latin-1")
    base, other, starts, grants, tagged = set(), set(), [], [], False
    for end, (is_base, label, length) in phrases.iter(flat):
        if is_base:
            starts.append(end - length + 1)
            base.add(label)
        elif label:
            other.add(label)
        else:
            tagged = True
    grants += map(freedom_of, base | other)
    plain = text.decode("utf-8", "replace") if tagged else ""
    for tag in TAG.finditer(plain):
        try:
            grant, labels = evaluate(plain, tag.end())
        except ValueError:
            grant, labels = UNKNOWN_LICENCE, set()
        grants.append(grant)
        other |= labels
    first, last = (flat.count(" ", 0, x) for x in (min(starts), max(starts))) if starts else (None, None)
    return (len(words), len(starts), first, last,
            ",".join(sorted(base)), ",".join(sorted(base | other)), min(grants, default=0.0))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  notices: Mapping[str, str] = NOTICES, more: Mapping[str, str] = MORE_NOTICES) -> DataFrame:
    """One row for each document: its number of words, the places of the base phrases (count, first and
    last word), the labels found and a score from 0 (no licence found, or none that permits reuse) to 1.

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. A null text is an
    empty one: no words, no places, empty labels, score 0. Repeated rows give repeated results. No
    shuffle; a task holds one Arrow batch.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton(notices, more)
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            rows = [scan_text(x.as_py() or b"", phrases) for x in texts]
            columns = [pa.array(x, f.type) for x, f in zip(zip(*rows), SCHEMA)] if rows else [pa.array([], f.type) for f in SCHEMA]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *SCHEMA.names])

    kind = documents.schema[id_column].dataType.simpleString()
    found = documents.select(id_column, text_column).mapInArrow(
        scan, f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    return found.withColumnRenamed("id", id_column)
