"""License detection by template matching.

All templates are compiled into a single word-level automaton. Optional groups and alternations
become branches, and a wildcard becomes a chain of states that accept any word, so a passage matches
only if it contains all required wording exactly. A vectorized prefilter finds the bigrams that can
start a template, and the automaton runs only from those positions.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, ifnull, lit, sort_array

from playledger.llm.batches import PUNCTUATION_TRANSLATION, Columns, Words, map_slices
from playledger.llm.columns import text_or_empty
from playledger.llm.license_templates import TEMPLATES

_MARKUP = re.compile(r"<[^<>:]*:\d+>|[\[\]()|]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CLOSING = {"[": "]", "(": ")"}
_ANY_WORD = -1
_START = 0

_MATCH_SCHEMA = (
    "struct<template: int, label: string, start: bigint, end: bigint, exact_words: int>"
)


class Match(NamedTuple):
    """A template match over words [`start`, `end`). `exact_words` excludes wildcard matches."""

    template: int
    label: str
    start: int
    end: int
    exact_words: int


class TemplateAutomaton:
    """A position automaton: each state is one word of a template, entered by reading that word."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.vocabulary: dict[str, int] = {}
        self.moves: list[dict[int, list[int]]] = [{}]
        self.accepting: dict[int, int] = {}
        for index, (label, markup) in enumerate(templates):
            tokens = iter(_MARKUP.findall(markup.encode().lower().decode()))
            end_states = self._compile(tokens, {_START}, None)
            if _START in end_states or _ANY_WORD in self.moves[_START]:
                raise ValueError(
                    f"A template of {label} has no fixed word to begin with"
                )
            self.accepting |= dict.fromkeys(end_states, index)

        # Bigrams that can start a template. The last row and column cover out-of-vocabulary words.
        self.openings = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        for word_id, states in self.moves[_START].items():
            for state in states:
                allows_any_next = (
                    state in self.accepting or _ANY_WORD in self.moves[state]
                )
                self.openings[
                    word_id, slice(None) if allows_any_next else list(self.moves[state])
                ] = True

    def scan(self, words: Words) -> list[list[Match]]:
        """Return each text's matches, ordered by start position and template.

        Matches contained in another match of the same template are dropped.
        """
        word_ids = words.index_in(list(self.vocabulary))
        starts = np.flatnonzero(self.openings[word_ids, np.roll(word_ids, -1)])
        text_indices = words.offsets.searchsorted(starts, "right") - 1
        matches: list[list[Match]] = [[] for _ in words.counts]
        last_match_ends = [0] * len(self.labels)
        for start, text_index in zip(starts.tolist(), text_indices.tolist()):
            text_start, text_end = words.offsets[text_index : text_index + 2].tolist()
            for template, (length, exact_words) in sorted(
                self._accepted(word_ids[start:text_end]).items()
            ):
                if start + length > last_match_ends[template]:
                    last_match_ends[template], offset = (
                        start + length,
                        start - text_start,
                    )
                    label = self.labels[template]
                    matches[text_index].append(
                        Match(template, label, offset, offset + length, exact_words)
                    )
        return matches

    def _accepted(self, word_ids: np.ndarray) -> dict[int, tuple[int, int]]:
        """Return the (length, exact word count) of the longest matching prefix per template."""
        accepted, active_states = {}, {_START: 0}
        for length, word_id in enumerate(word_ids, 1):
            next_states: dict[int, int] = {}
            for state, exact_words in active_states.items():
                for symbol, increment in ((word_id, 1), (_ANY_WORD, 0)):
                    for target in self.moves[state].get(symbol, ()):
                        next_states[target] = max(
                            next_states.get(target, 0), exact_words + increment
                        )
            if not (active_states := next_states):
                break
            for state in sorted(
                active_states.keys() & self.accepting.keys(), key=active_states.get
            ):
                accepted[self.accepting[state]] = (length, active_states[state])
        return accepted

    def _compile(
        self, tokens: Iterator[str], entry_states: set[int], closing_token: str | None
    ) -> set[int]:
        """Compile tokens up to `closing_token`, starting from `entry_states`; return end states."""
        end_states, current_states = set(), entry_states
        for token in tokens:
            if token == closing_token:
                return end_states | current_states
            if token in _CLOSING.values():
                raise ValueError(f"A template closes with {token} what it never opened")
            if token == "|":
                end_states = end_states | current_states
                current_states = entry_states
            elif token in _CLOSING:
                group_ends = self._compile(tokens, current_states, _CLOSING[token])
                current_states = (
                    group_ends | current_states if token == "[" else group_ends
                )
            elif token.startswith("<"):
                tail_states = current_states
                for _ in range(int(token[:-1].rpartition(":")[2])):
                    tail_states = self._add_state(tail_states, _ANY_WORD)
                    current_states = current_states | tail_states
            else:
                word_id = self.vocabulary.setdefault(token, len(self.vocabulary))
                current_states = self._add_state(current_states, word_id)
        if closing_token:
            raise ValueError(f"A template lacks a closing {closing_token}")
        return end_states | current_states

    def _add_state(self, source_states: set[int], word_id: int) -> set[int]:
        for state in source_states:
            self.moves[state].setdefault(word_id, []).append(len(self.moves))
        self.moves.append({})
        return {len(self.moves) - 1}


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, license `matches` (see `Match`), `labels` and `score`.

    Words are runs of letters, digits and non-ASCII characters, indexed from 0. Labels are distinct
    and sorted. The score is 1 - 0.5 ** (n / 2), where n is the highest `exact_words` of any match,
    or 0 if nothing matches. Null and empty texts have no words. Rows are scanned independently,
    regardless of id, with no shuffle.
    """
    automaton = TemplateAutomaton(templates)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], PUNCTUATION_TRANSLATION)
        return {"n_words": words.counts, "matches": automaton.scan(words)}

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    max_exact_words = ifnull(array_max("matches.exact_words"), lit(0))
    scanned_df = map_slices(
        texts_df,
        scan_batch,
        f"doc_id bigint, n_words bigint, matches array<{_MATCH_SCHEMA}>",
    )
    return scanned_df.select(
        "*",
        sort_array(array_distinct("matches.label")).alias("labels"),
        (1 - F.pow(0.5, max_exact_words / 2)).alias("score"),
    )
