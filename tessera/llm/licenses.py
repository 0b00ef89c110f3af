"""License notices in documents, by an exact set-similarity join with templates.

A window of a text matches if it contains at least a given share of a template's distinct words. It is as long as
the template, or up to ``SLACK`` longer where words were put in between. The join finds every such window without
looking at the others:

* Words are ordered by how often they occur in all documents. If a window may lack ``m`` words of a
  template, it has one of the template's ``m + 1`` rarest (its prefix), so only places near those are tried.
* A text with fewer words than must match is passed over (length filter).
* A window in which the rarest word found is the ``i``-th of the template can't have the ``i - 1`` before it,
  and is dropped if too few remain (positional filter).

The templates are given by the caller and small, so each task holds their index; documents are not shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LETTERS, texts


@dataclass(frozen=True)
class Template:
    """A notice's words, and the label of a text that has them."""

    label: str
    text: str


#: Short forms that name a license or a reservation.
PHRASES = (Template("cc-by", "cc by"), Template("gpl", "general public license"), Template("reserved", "all rights reserved"))
#: Opening words of common licenses and of the notices that refer to them.
NOTICES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike license"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("gnu", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)
#: Most words that all templates may have together, since every task holds them.
MAX_TEMPLATE_WORDS = 1_000_000

#: Share of a template's length by which a window may be longer.
SLACK = 0.4

PLACE = "struct<label:string,start:bigint,end:bigint,containment:double,exact:boolean>"
ARROW_PLACE = pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "containment": pa.float64(), "exact": pa.bool_()})


class TemplateIndex:
    """Templates by the rare words that a matching window can't all lack."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], containment: float):
        self.by_word: dict[bytes, list[int]] = defaultdict(list)
        self.entries = []
        for template in templates:
            words = LETTERS.findall(template.text.encode().lower())
            if not words:
                continue
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = ceil(containment * len(ordered) - 1e-9)
            for word in ordered[: len(ordered) - needed + 1]:
                self.by_word[word].append(len(self.entries))
            self.entries.append((template.label, words, {w: i for i, w in enumerate(ordered)}, needed))

    def places(self, words: list[bytes]) -> list[dict]:
        """Every stretch of the text that matches: of overlapping windows of one template the best is given,
        but each exact occurrence of its words in order is given too. What lies directly before a chosen window
        is tried again without the words that they share."""
        tries, rare = defaultdict(set), defaultdict(list)
        for at, word in enumerate(words):
            if word in self.by_word:
                for entry in self.by_word[word]:
                    rare[entry].append(at)
                    length = len(self.entries[entry][1])
                    tries[entry].update(range(max(0, at - length + 1), at + 1))
        found = []
        for entry, starts in tries.items():
            label, template, rank, needed = self.entries[entry]
            if len(words) < needed:
                continue
            size = len(template)

            def match(start: int, end: int) -> tuple[bool, float, int, int] | None:
                window = words[start:end]
                ranks = {rank[w] for w in window if w in rank}
                if len(ranks) < needed or len(rank) - min(ranks) < needed:
                    return None
                return window != template, -len(ranks) / len(rank), start, start + len(window)

            chosen: list[tuple[bool, float, int, int]] = []
            for place in sorted(filter(None, (match(start, start + size) for start in starts))):
                other, _, start, end = place
                at = bisect_left(chosen, start, key=lambda p: p[2])
                if not other or ((at == 0 or chosen[at - 1][3] <= start) and (at == len(chosen) or end <= chosen[at][2])):
                    chosen.insert(at, place)
            left = 0
            for place in list(chosen):
                right = place[2]
                while right - left >= needed:
                    shorter = [match(start, right) for start in range(max(left, right - size + 1), right) if start in starts]
                    best = min(filter(None, shorter), default=None)
                    if not best:
                        break
                    chosen.append(best)
                    right = best[2]
                left = place[3]
            chosen += self._stretched(entry, words, rare[entry], sorted(place[2:] for place in chosen))
            found += [{"label": label, "start": start, "end": end, "containment": -share, "exact": not other} for other, share, start, end in chosen]
        return sorted(found, key=lambda p: (p["start"], p["label"]))


    def _stretched(self, entry: int, words: list[bytes], rare: list[int], taken: list[tuple[int, int]]) -> list[tuple[bool, float, int, int]]:
        """Windows with words put in between, around the rare words and clear of the places ``taken``."""
        _, template, rank, needed = self.entries[entry]
        longest = len(template) + int(len(template) * SLACK)
        found: list[tuple[bool, float, int, int]] = []
        held: dict[bytes, int] = {}  # the template's words in the window, each at its last position, oldest first
        ready, at, passed = False, 0, 0

        def close() -> None:
            if ready:
                found.append((True, -len(held) / len(rank), min(held.values()), max(held.values()) + 1))
            held.clear()

        for place in rare:
            for at in range(max(at, place - longest + 1), min(place + longest, len(words))):
                while passed < len(taken) and taken[passed][1] <= at:
                    passed += 1
                inside = passed < len(taken) and taken[passed][0] <= at
                if inside or (ready and (words[at] in held or at - next(iter(held.values())) >= longest)):
                    close()
                    ready = False
                if inside or words[at] not in rank:
                    continue
                held.pop(words[at], None)
                held[words[at]] = at
                while at - next(iter(held.values())) >= longest or (passed and next(iter(held.values())) < taken[passed - 1][1]):
                    del held[next(iter(held))]
                ready = len(held) >= needed
            at = max(at, min(place + longest, len(words)))
        close()
        return found


def word_frequencies(documents: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, int]:
    """How often each word of the templates occurs in all documents."""
    wanted = frozenset(w for t in templates for w in LETTERS.findall(t.text.encode().lower()))
    if len(wanted) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have {len(wanted)} different words, more than {MAX_TEMPLATE_WORDS}")

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in texts(batch.column(0)):
                seen.update(wanted.intersection(words := LETTERS.findall(text.lower())) and [w for w in words if w in wanted])
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = documents.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row.word): row.n for row in counts.collect()}


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, containment: float = 0.8) -> DataFrame:
    """Find license notices in every whole ``text`` of ``documents``.

    The result has all rows and columns with ``n_words`` and ``places``, the matching stretches in order:
    label, start and end in words, the share of the template's distinct words that it has, and whether it
    is the template word for word; input columns of these names are replaced. Words are runs of letters,
    digits and characters beyond ASCII, with A-Z in lower case. A null text is an empty one, without places.
    """
    index = TemplateIndex(templates, word_frequencies(documents, templates), containment)

    @F.arrow_udf(f"struct<n_words:bigint,places:array<{PLACE}>>")
    def scan(column: pa.Array) -> pa.Array:
        words = (LETTERS.findall(text.lower()) for text in texts(column))
        return pa.array([{"n_words": len(w), "places": index.places(w)} for w in words], pa.struct({"n_words": pa.int64(), "places": pa.list_(ARROW_PLACE)}))

    rest = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "places")]
    return documents.select(*rest, scan(F.col("text")).alias("_scan")).select(*rest, "_scan.*")
