"""Licence notices in texts, found even where they were mistyped.

Texts and notices are compared as lower-case words with one space between them. A notice that may
differ in ``k`` letters is cut into ``k + 1`` pieces: wherever it stands, at least one piece stands
unchanged. All pieces of all notices are looked up in one pass, and only the places that they point
to are matched with errors allowed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tablemend.llm.text_arrays import map_texts

#: Phrases that name a licence, wherever their words stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Short notices of public licences, and the label of each.
NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "distributed under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "released under the apache license version 2 0": "apache-2",
    "you may obtain a copy of the license at http www apache org licenses": "apache-2",
    "licensed under the gnu general public license version 2": "gpl-2",
    "under the terms of the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license version 3": "gpl-3",
    "licensed under the gnu lesser general public license version 2 1": "lgpl-2.1",
    "licensed under the gnu lesser general public license version 3": "lgpl-3",
    "licensed under the gnu affero general public license version 3": "agpl-3",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under the mozilla public license version 2 0": "mpl-2",
    "licensed under the bsd 2 clause license": "bsd-2",
    "licensed under the bsd 3 clause license": "bsd-3",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software": "isc",
    "this is free and unencumbered software": "unlicense",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nd 4 0": "cc-by-nd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by nc sa 4 0": "cc-by-nc-sa",
    "licensed under cc by nc nd 4 0": "cc-by-nc-nd",
    "creative commons attribution 4 0 international": "cc-by",
    "creative commons attribution sharealike 4 0 international": "cc-by-sa",
    "creative commons attribution noncommercial 4 0 international": "cc-by-nc",
}
#: Letters of a notice that may be wrong, missing or too many.
ERRORS = 2

_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("errors", pa.int32())]))


@dataclass(frozen=True)
class Span:
    """A notice found in a text, from one letter to another."""
    start: int
    end: int
    errors: int
    label: str
    share: float


class NoticeFinder:
    """Finds notices in which at most ``errors`` letters are wrong, missing or too many.

    Other digits are no error: they would name another version.
    """

    def __init__(self, notices: dict[str, str], errors: int = ERRORS):
        import ahocorasick
        import regex

        self._errors, self._patterns, pieces = errors, [], {}
        for number, (notice, label) in enumerate(notices.items()):
            self._patterns.append((regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}:[^0-9]}}"),
                                   len(notice), label))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(notice[start:end], []).append((number, start, end - start))
        self._pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self._pieces.add_word(piece, uses)
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str) -> list[Span]:
        """The best notices of ``text``, in order; of several that overlap, those with the fewest
        errors, and of these the longest."""
        if not len(self._pieces):
            return []
        # Where each notice would start if the pieces found were part of it.
        starts: dict[int, list[int]] = {}
        for last, uses in self._pieces.iter(text):
            for number, offset, length in uses:
                starts.setdefault(number, []).append(last + 1 - length - offset)
        found = []
        for number, places in starts.items():
            pattern, length, label = self._patterns[number]
            searched = 0  # Several pieces point to the same notice, which is matched once.
            for place in sorted(set(places)):
                begin = max(place - self._errors, searched)
                end = min(place + length + self._errors, len(text))
                match = pattern.search(text, begin, end) if end - begin >= length - self._errors else None
                if match:
                    errors = sum(match.fuzzy_counts)
                    found.append(Span(*match.span(), errors, label, 1 - errors / length))
                    searched = match.end()
        best: list[Span] = []
        for span in sorted(set(found), key=lambda s: (s.errors, s.start - s.end, s.start, s.label)):
            at = bisect(best, span.start, key=lambda s: s.start)
            if (at == 0 or best[at - 1].end <= span.start) and (at == len(best) or span.end <= best[at].start):
                best.insert(at, span)
        return best


def phrase_places(text: str, phrases: Iterable[str]) -> list[tuple[int, str]]:
    """Every ``(letter, phrase)`` where a phrase's whole words stand in ``text``."""
    padded, places = f" {text} ", []
    for phrase in phrases:
        at = padded.find(f" {phrase} ")
        while at >= 0:
            places.append((at, phrase))
            at = padded.find(f" {phrase} ", at + 1)
    return sorted(places)


def word_numbers(text: str, letters: Iterable[int]) -> list[int]:
    """The number of the word, from 0, that each of the rising places ``letters`` lies in."""
    numbers, number, before = [], 0, 0
    for letter in letters:
        number += text.count(" ", before, letter)
        numbers.append(number)
        before = max(before, letter)
    return numbers


SCANNED = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
           "score double, notices array<struct<label: string, first_word: long, last_word: long, errors: int>>")


def find_licenses(docs: DataFrame, carried: list[str], phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Add to the ``carried`` columns what licences each whole text names.

    A word is a run of letters, digits and non-ASCII characters, and A-Z count as a-z.
    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are the first and
    last word at which one starts (NULL if none does), and ``base_labels`` names their licences.
    ``notices`` lists the notices found, exactly or with errors, by their first and last word.
    ``labels`` joins both kinds. ``score`` is 1 if a phrase was found, or else the share of right
    letters in the best notice, or 0.

    A NULL text counts as empty. Rows are judged one by one, repeated ones too; an empty table gives
    an empty result.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    made: list[NoticeFinder] = []

    def scan(texts: list[bytes]) -> list[list]:
        if not made:
            made.append(NoticeFinder(notices))
        return list(zip(*[scan_one(text, made[0]) for text in texts])) or [[]] * 8

    def scan_one(raw: bytes, finder: NoticeFinder) -> tuple:
        words = raw.translate(_WORD_BYTES).split()
        text = b" ".join(words).decode()
        places = phrase_places(text, phrases)
        spans = finder.find(text)
        starts = word_numbers(text, [places[0][0], places[-1][0]]) if places else [None, None]
        base = {phrases[phrase] for _, phrase in places}
        # A notice with errors can begin or end with a space, which belongs to no word of it.
        firsts = word_numbers(text, [s.start + 1 for s in spans])
        lasts = word_numbers(text, [s.end - 1 for s in spans])
        listed = [{"label": s.label, "first_word": first, "last_word": last, "errors": s.errors}
                  for s, first, last in zip(spans, firsts, lasts)]
        score = 1.0 if places else max([s.share for s in spans], default=0.0)
        return (len(words), len(places), *starts, ",".join(sorted(base)),
                ",".join(sorted(base | {s.label for s in spans})), score, listed)

    return map_texts(docs, carried, scan, SCANNED)


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """The licences that every document of a folder names."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
