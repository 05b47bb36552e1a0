"""License notices found by matching template markup against a text's words.

A template is the wording of a notice.  ``[...]`` encloses words that may be
left out and ``{n}`` stands for up to ``n`` arbitrary words, such as a name or
a year; ``{-word|word}`` stands for all words up to the wording that follows it,
but never passes one of those named.  Templates compile to automata over words; a
notice is found where the automaton accepts, that is, where all mandatory wording
stands exactly.  The permissive licenses are held whole, so a text that alters
their terms anywhere is not taken for them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame

from tillroll.llm.texts import annotate, plain_words

# Phrases that always count, with their labels.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# Wording of common license notices, with their labels.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0 [the license]"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software "
        "and associated documentation files {2} to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions the above copyright notice and this permission notice [including the next "
        "paragraph] shall be included in all copies or substantial portions of the software the software is "
        "provided {2} without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "{12} be liable for any claim damages or other liability whether in an action of contract tort or "
        "otherwise arising from out of or in connection with the software or the use or other dealings in the "
        "software",
    ),
    ("mit", "[released] [licensed] under the [terms of the] mit license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met [1] redistributions of source code must retain the "
        "above copyright notice this list of conditions and the following disclaimer [2] redistributions in "
        "binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution [[3] neither "
        "the name of {12} nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission] this software is provided by {14} and "
        "any express or implied warranties including but not limited to the implied warranties of "
        "merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable "
        "for any direct indirect incidental special exemplary or consequential damages including but not "
        "limited to procurement of substitute goods or services loss of use data or profits or business "
        "interruption however caused and on any theory of liability whether in contract strict liability or "
        "tort including negligence or otherwise arising in any way out of the use of this software even if "
        "advised of the possibility of such damage",
    ),
    (
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee "
        "is hereby granted provided that the above copyright notice and this permission notice appear in all "
        "copies the software is provided {2} and {12} disclaims all warranties with regard to this software "
        "including all implied warranties of merchantability and fitness in no event shall {12} be liable for "
        "any special direct indirect or consequential damages or any damages whatsoever resulting from loss of "
        "use data or profits whether in an action of contract negligence or other tortious action arising out "
        "of or in connection with the use or performance of this software",
    ),
    (
        "gpl-notice",
        "free software you can redistribute it and or modify it under the terms of the gnu [lesser] [affero] "
        "general public license as published by the free software foundation",
    ),
    ("gpl-notice", "licensed under the [terms of the] gnu [lesser] [affero] general public license [version {2}]"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    (
        "creative-commons",
        "licensed under [a] [the] creative commons {6} [4 0] [3 0] [international] license",
    ),
    ("creative-commons", "licensed under cc by [nc] [nd] [sa] [4 0] [3 0]"),
    # Names of holders are long at times, but hold none of these words.
    ("copyright", "copyright [c] {-copyright|is|are|was|were|has|have|it|this|that|to} all rights reserved"),
)


class TokenAutomaton:
    """The automaton of one template: for each state the next states by word,
    and those reached by any word."""

    def __init__(self, markup: str) -> None:
        self._free: list[list[int]] = [[]]
        self._by_word: list[dict[bytes, int]] = [{}]
        self._by_any: list[int | None] = [None]
        self._barred: dict[int, set[bytes]] = {}
        optional: list[int] = []
        state = 0
        for piece in re.findall(r"\[|\]|\{\d+\}|\{-[\w|]+\}|[^\s\[\]{}]+", markup):
            if piece == "[":
                optional.append(state)
            elif piece == "]":
                self._free[optional.pop()].append(state)
            elif piece[:2] == "{-":
                region = self._add()
                self._free[state].append(region)
                self._by_any[region] = state = region
                self._barred[region] = set(piece[2:-1].encode("utf-8").split(b"|"))
            elif piece[0] == "{":
                skipped = []
                for _ in range(int(piece[1:-1])):
                    skipped.append(state)
                    self._by_any[state] = state = self._add()
                for earlier in skipped:
                    self._free[earlier].append(state)
            else:
                following = self._add()
                self._by_word[state][piece.encode("utf-8")] = following
                state = following
        self.final = state
        self.start = self._closed({0})

    def _add(self) -> int:
        self._free.append([])
        self._by_word.append({})
        self._by_any.append(None)
        return len(self._free) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for following in self._free[todo.pop()]:
                if following not in states:
                    states.add(following)
                    todo.append(following)
        return frozenset(states)

    def first_words(self) -> set[bytes]:
        """Words a match can start with; a template may not start with any word."""
        if any(self._by_any[s] is not None for s in self.start) or self.final in self.start:
            raise ValueError("a template must start with a word of its own")
        return {word for s in self.start for word in self._by_word[s]}

    def end(self, words: list[bytes], start: int) -> int | None:
        """End of the longest match that starts at ``start``, if any."""
        states, found = self.start, None
        for position in range(start, len(words)):
            word = words[position]
            following = {self._by_word[s][word] for s in states if word in self._by_word[s]}
            following |= {self._by_any[s] for s in states if self._by_any[s] is not None and word not in self._barred.get(s, ())}
            if not following:
                break
            states = self._closed(following)
            if self.final in states:
                found = position + 1
                states = states.difference(self._barred)
        return found


def _scanner(notices: tuple[tuple[str, str], ...]) -> Callable:
    starts: dict[bytes, list[tuple[str, bool, TokenAutomaton]]] = {}
    for templates, always in ((PHRASES, True), (notices, False)):
        for label, markup in templates:
            automaton = TokenAutomaton(markup)
            for word in automaton.first_words():
                starts.setdefault(word, []).append((label, always, automaton))

    def one(text: str) -> tuple:
        words = plain_words(text)
        places, base, labels, covered = [], set(), set(), set()
        for position, word in enumerate(words):
            if word in starts:
                for label, always, automaton in starts[word]:
                    end = automaton.end(words, position)
                    if end is not None:
                        labels.add(label)
                        covered.update(range(position, end))
                        if always:
                            base.add(label)
                            places.append(position)
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), len(covered) / len(words) if words else 0.0,
        )

    def compute(texts: Iterator[str]) -> Iterable[tuple]:
        return map(one, texts)

    return compute


def license_notices(documents: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """One row per document with the license wording found in it.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    fixed phrases; ``labels`` adds the notices, and ``score`` is the share of
    the document's words that belong to either.  A null or empty text has no
    words, null positions, empty labels and score 0; overlapping places all
    count; repeated rows are scanned each on their own, and further columns
    are ignored.
    """
    return annotate(
        documents, lambda: _scanner(notices),
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
