"""License notices in texts, also with small edits.

A notice with an error budget of e is split into e + 1 seeds, one of which
any occurrence within the budget holds unchanged.  The text around a seed's
exact hit is then matched with the ``regex`` library's bounded errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.folding import folded_words, pieces, rows

#: Phrases that name a license by themselves.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Short notices, as lower-case words, and their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("licensed under the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by 4 0", "cc-by"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("all rights reserved", "reserved"),
)

#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 15


class NoticeSearch:
    """Finds notices in folded texts."""

    def __init__(self, notices=NOTICES):
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        for k, (text, label) in enumerate(notices):
            text = text.encode().decode("latin-1")
            errors = len(text) // CHARS_PER_ERROR
            self.notices.append((label, errors, len(text), regex.compile(
                rf"(?b)\b(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}\b")))
            for offset, seed in pieces(text, errors + 1):
                self.seeds.add_word(seed, [*self.seeds.get(seed, []), (k, offset + len(seed) - 1)])
        self.seeds.make_automaton()

    def spans(self, text: str) -> list[tuple[int, int, str, int, int]]:
        """Start, end, label, errors and notice length of each notice found."""
        found, done = [], {}
        for end, hits in self.seeds.iter(text):
            for k, offset in hits:
                label, errors, size, pattern = self.notices[k]
                start = end - offset
                if start < done.get(k, 0):
                    continue
                match = pattern.search(text, max(0, start - errors), start + size + 2 * errors)
                if match:
                    found.append((match.start(), match.end(), label, sum(match.fuzzy_counts), size))
                    done[k] = match.end()
        return found


def _starts(text: str, phrase: str) -> Iterator[int]:
    """Where ``phrase`` stands in ``text`` as whole words; ``text`` has a space at either end."""
    at = text.find(f" {phrase} ")
    while at >= 0:
        yield at
        at = text.find(f" {phrase} ", at + 1)


_COLUMNS = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(),
    "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    "notices": pa.string()}


def scanned_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Per row of ``docs``, the license phrases and notices in its text.

    ``n_words`` counts the words, ``n_base`` the places of the phrases, and
    ``first_word`` and ``last_word`` are the first and last such place (null
    without one).  ``labels`` adds the labels of notices found with edits to
    ``base_labels``.  ``score`` is the likeness of the best match, 1 for an
    exact one and 0 for none.  ``notices`` lists the spans of the notices as
    ``label:first word:end word``.  Null counts as an empty text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices)
        for batch in batches:
            out = []
            for part in rows(batch):
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = folded_words(text)
                    plain = f" {b' '.join(words).decode('latin-1')} "
                    spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
                    places = [(int(np.searchsorted(spaces, at)), label)
                              for phrase, label in phrases for at in _starts(plain, phrase)]
                    base = {label for _, label in places}
                    spans = search.spans(plain)
                    score = max([float(bool(places)), *(1 - errors / size for *_, errors, size in spans)])
                    out.append((
                        doc, len(words), len(places), min(places)[0] if places else None,
                        max(places)[0] if places else None, ",".join(sorted(base)),
                        ",".join(sorted(base | {span[2] for span in spans})), score,
                        ",".join(f"{label}:{np.searchsorted(spaces, start, 'right') - 1}:{np.searchsorted(spaces, end)}"
                                 for start, end, label, *_ in sorted(spans))))
            columns = list(zip(*out)) or [[]] * len(_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _COLUMNS.values())], list(_COLUMNS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double, notices string")
