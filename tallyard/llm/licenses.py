"""License detection by word-level matching of marked-up templates.

All templates are compiled into a single automaton over words. Optional regions become skip edges, wildcards become a
bounded chain of edges that accept any word, and all other words must match exactly. A vectorised prefilter on each
batch's word hashes restricts the automaton to positions that match the first two words of a template.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from tallyard.llm.arrays import chain_hashes, lookup_sorted
from tallyard.llm.license_templates import MENTIONS, TEMPLATES, Template
from tallyard.llm.tasks import utf8, with_arrow_columns
from tallyard.llm.texts import Texts, WordSequences

# Lookup table for ``bytes.translate``: 1 for digits, lowercase letters and every byte of a non-ASCII character.
WORD_BYTES = bytes(
    byte >= 0x80 or chr(byte).isdigit() or chr(byte).islower() for byte in range(256)
)

_MARKUP = re.compile(rb'<[^<>]*:\d+>|[\[\]()|]|"?[0-9a-z\x80-\xff]+"?')
_OPENING_QUOTE = "“".encode()
_CLOSING_QUOTE = "”".encode()
_CLOSING_BRACKETS = {b"[": b"]", b"(": b")"}
_ANY_WORD = b""
_START_STATE = 0

_MATCHES_SCHEMA = "license_matches array<struct<label: string, evidence: double, start: long, end: long>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = (*MENTIONS, *TEMPLATES),
    text_column: str = "text",
) -> DataFrame:
    """Append ``license_matches``, ``licenses`` (sorted distinct labels), ``score`` and ``n_words`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each match holds the
    template's label and evidence and a half-open word range; only the shortest match per template and start word is
    reported. The score is the maximum evidence. Null or empty texts have no matches and score 0. Rows are scanned
    independently, without a shuffle.
    """
    automaton = TokenAutomaton(templates)
    scanned_df = with_arrow_columns(
        documents, f"{_MATCHES_SCHEMA}, n_words long", automaton.scan, utf8(text_column)
    )
    return scanned_df.drop("licenses", "score").withColumns(
        {
            "licenses": array_sort(array_distinct("license_matches.label")),
            "score": coalesce(array_max("license_matches.evidence"), lit(0.0)),
        }
    )


def _quote_variants(token: bytes) -> list[bytes]:
    """Return a token's unquoted and curly-quoted forms. Curly quotes are non-ASCII, so they are part of the word."""
    curly_quoted = re.sub(b'^"', _OPENING_QUOTE, token).replace(b'"', _CLOSING_QUOTE)
    return sorted({token.strip(b'"'), curly_quoted})


class TokenAutomaton:
    """An acyclic nondeterministic finite automaton (NFA) with edges labelled by words."""

    def __init__(self, templates: Sequence[Template]):
        self._edges: list[dict[bytes, set[int]]] = [{}]
        self._accepts: dict[int, list[int]] = defaultdict(list)
        self._results = [(template.label, template.evidence) for template in templates]
        for template_idx, template in enumerate(templates):
            markup = (
                template.markup.encode()
                .lower()
                .replace(_OPENING_QUOTE, b'"')
                .replace(_CLOSING_QUOTE, b'"')
            )
            for state in self._compile(
                iter(_MARKUP.findall(markup)), {_START_STATE}, None
            ):
                self._accepts[state].append(template_idx)
        self._first_words, self._openings = self._opening_hashes()

    def scan(self, column: pa.Array) -> tuple[list[list[tuple]], np.ndarray]:
        """Return each text's matches, ordered by start position, and its word count."""
        texts = Texts.of(column)
        words = WordSequences(Texts(texts.data.lower(), texts.offsets), WORD_BYTES)
        hashes = words.values()
        matches = [[] for _ in range(len(texts))]
        is_candidate = lookup_sorted(self._first_words, hashes) >= 0
        is_candidate[:-1] |= (
            lookup_sorted(self._openings, chain_hashes(hashes[:-1], hashes[1:])) >= 0
        )
        starts = np.flatnonzero(is_candidate)
        offsets = words.offsets.tolist()
        for start, row in zip(
            starts.tolist(), (np.searchsorted(offsets, starts, "right") - 1).tolist()
        ):
            for template_idx, end in sorted(
                self._run(words, start, offsets[row + 1]).items()
            ):
                matches[row].append(
                    (
                        *self._results[template_idx],
                        start - offsets[row],
                        end - offsets[row],
                    )
                )
        return matches, np.diff(offsets)

    def _run(self, words: WordSequences, position: int, end: int) -> dict[int, int]:
        """Map the index of each template that matches at ``position`` to the end of its shortest match."""
        states, match_ends = {_START_STATE}, {}
        while states and position < end:
            states = self._follow(states, words[position])
            position = position + 1
            for state in states & self._accepts.keys():
                match_ends = dict.fromkeys(self._accepts[state], position) | match_ends
        return match_ends

    def _follow(self, states: set[int], word: bytes) -> set[int]:
        return {
            target
            for state in states
            for label in (word, _ANY_WORD)
            for target in self._edges[state].get(label, ())
        }

    def _compile(
        self,
        tokens: Iterator[bytes],
        entry_states: set[int],
        closing_bracket: bytes | None,
    ) -> set[int]:
        """Compile the tokens up to ``closing_bracket``, starting from ``entry_states``, and return the exit states."""
        states, branch_exits = entry_states, set()
        while (token := next(tokens, None)) != closing_bracket:
            if token is None or token in _CLOSING_BRACKETS.values():
                raise ValueError("the brackets of a template do not match")
            if token in _CLOSING_BRACKETS:
                states = self._compile(tokens, states, _CLOSING_BRACKETS[token]) | (
                    states if token == b"[" else set()
                )
            elif token == b"|":
                states, branch_exits = entry_states, branch_exits | states
            elif token.startswith(b"<"):
                wildcard_states = [self._add_edge(states, _ANY_WORD)]
                while len(wildcard_states) < int(token[:-1].rpartition(b":")[2]):
                    wildcard_states.append(
                        self._add_edge({wildcard_states[-1]}, _ANY_WORD)
                    )
                states = set(wildcard_states)
            else:
                states = {
                    self._add_edge(states, word) for word in _quote_variants(token)
                }
        return states | branch_exits

    def _add_edge(self, sources: set[int], word: bytes) -> int:
        self._edges.append({})
        for source in sources:
            self._edges[source].setdefault(word, set()).add(len(self._edges) - 1)
        return len(self._edges) - 1

    def _opening_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hashes of the unigrams that can start a match whatever follows, and of the other leading bigrams."""
        if _START_STATE in self._accepts or _ANY_WORD in self._edges[_START_STATE]:
            raise ValueError(
                "a template must have mandatory wording, and cannot begin with a replaceable region"
            )
        unigrams, bigrams = [], []
        for first_word, states in self._edges[_START_STATE].items():
            next_words = {
                next_word for state in states for next_word in self._edges[state]
            }
            if _ANY_WORD in next_words or states & self._accepts.keys():
                unigrams.append(first_word)
            else:
                bigrams += [
                    word for next_word in next_words for word in (first_word, next_word)
                ]
        unigrams, bigrams = (
            WordSequences(Texts.of(pa.array(words, pa.binary())), WORD_BYTES).values()
            for words in (unigrams, bigrams)
        )
        return np.sort(unigrams), np.sort(chain_hashes(bigrams[::2], bigrams[1::2]))
