"""Licence text detection using finite automata compiled from template markup.

The automata are small and serialised with each task, so a scan is a single pass with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, transform

from stayline.llm.arrays import list_array_from_row_indices, to_struct_array
from stayline.llm.license_templates import TEMPLATES, Template
from stayline.llm.texts import ALPHANUMERIC, Words, text_udf, sanitised_text

# A match with this many mandatory words scores 0.5.
HALF_SCORE_WORDS = 3

_MARKUP_TOKEN_PATTERN = re.compile(rb"<\w+:(\d+)-(\d+)>|[][()|<>]|[0-9a-z\x80-\xff]+")
_CLOSING_BRACKETS = {b"[": b"]", b"(": b")"}
# Special symbols are negative; template word IDs start at 0. _NOTHING is an epsilon transition.
_NOTHING = -4
_ANY_WORD = -3
_OTHER_WORD = -2
_END_OF_TEXT = -1


class Automaton:
    """An acyclic NFA over words. States are in topological order; the last is the accept state."""

    def __init__(self, markup: str, symbols: dict[bytes, int]):
        """Compile ``markup``, adding its words to ``symbols``."""
        self.moves: list[list[tuple[int, int]]] = [[]]
        state, group_stack = 0, []
        for token_match in _MARKUP_TOKEN_PATTERN.finditer(markup.encode().lower()):
            token = token_match[0]
            if token_match[1]:
                state = self._add_gap(state, int(token_match[1]), int(token_match[2]))
            elif token in _CLOSING_BRACKETS:
                group_stack.append(
                    (_CLOSING_BRACKETS[token], state, [state] if token == b"[" else [])
                )
            elif token == b"|" and group_stack:
                group_stack[-1][2].append(state)
                state = group_stack[-1][1]
            elif group_stack and token == group_stack[-1][0]:
                state = self._add_state([*group_stack.pop()[2], state], _NOTHING)
            elif token in b"])|<>":
                raise ValueError(f"misplaced {token.decode()} in template {markup!r}")
            else:
                state = self._add_state(
                    [state], symbols.setdefault(token, len(symbols))
                )
        if group_stack:
            raise ValueError(f"unclosed region in template {markup!r}")
        self.n_mandatory = self._fewest_fixed_words()
        if not self.n_mandatory:
            raise ValueError(f"no mandatory wording in template {markup!r}")
        self._openers = self._first_symbols()

    def _add_state(self, sources: list[int], symbol: int) -> int:
        for source in sources:
            self.moves[source].append((symbol, len(self.moves)))
        self.moves.append([])
        return len(self.moves) - 1

    def _add_gap(self, state: int, min_words: int, max_words: int) -> int:
        if min_words > max_words:
            raise ValueError(
                f"a region cannot hold from {min_words} to {max_words} words"
            )
        gap_states = [state]
        for _ in range(max_words):
            gap_states.append(self._add_state(gap_states[-1:], _ANY_WORD))
        return self._add_state(gap_states[min_words:], _NOTHING)

    def _fewest_fixed_words(self) -> int:
        min_remaining = [0] * len(self.moves)
        for state in reversed(range(len(self.moves) - 1)):
            min_remaining[state] = min(
                (symbol >= 0) + min_remaining[target]
                for symbol, target in self.moves[state]
            )
        return min_remaining[0]

    def _first_symbols(self) -> list[int]:
        epsilon_closure, symbols = {0}, set()
        for state, transitions in enumerate(self.moves):
            if state in epsilon_closure:
                epsilon_closure.update(
                    target for symbol, target in transitions if symbol == _NOTHING
                )
                symbols.update(symbol for symbol, _ in transitions)
        return sorted(symbols - {_NOTHING})

    def run(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every match start position and the exclusive end of its longest match.

        Candidates advance together, each with its start and current position packed into one integer.
        """
        starts = np.flatnonzero(
            np.any([_accepts(s, tokens) for s in self._openers], axis=0)
        )
        candidates_by_state = defaultdict(list, {0: [starts << 32 | starts]})
        for state, transitions in enumerate(self.moves[:-1]):
            if state not in candidates_by_state:
                continue
            incoming = candidates_by_state.pop(state)
            candidates = (
                incoming[0]
                if len(incoming) == 1
                else np.unique(np.concatenate(incoming))
            )
            for symbol, target in transitions:
                advanced = candidates
                if symbol != _NOTHING:
                    advanced = (
                        candidates[_accepts(symbol, tokens[candidates & 0xFFFFFFFF])]
                        + 1
                    )
                if len(advanced):
                    candidates_by_state[target].append(advanced)
        accepted = np.sort(
            np.concatenate([starts[:0], *candidates_by_state[len(self.moves) - 1]])
        )
        longest = accepted[np.diff(accepted >> 32, append=-1) != 0]
        return longest >> 32, longest & 0xFFFFFFFF


def _accepts(symbol: int, tokens: np.ndarray) -> np.ndarray:
    return tokens != _END_OF_TEXT if symbol == _ANY_WORD else tokens == symbol


def _match_templates(
    automata: list[Automaton], known: pa.Array, texts: pa.Array
) -> pa.Array:
    words = Words.split(texts, ALPHANUMERIC)
    symbols = pc.index_in(words.strings(), known).fill_null(_OTHER_WORD).to_numpy()
    tokens = np.insert(symbols, words.offsets[1:], _END_OF_TEXT)
    template_spans = [automaton.run(tokens) for automaton in automata]
    template_ids = np.repeat(
        np.arange(len(template_spans)), [len(starts) for starts, _ in template_spans]
    )
    starts, ends = np.concatenate(template_spans, axis=1)
    order = np.argsort(starts, kind="stable")
    template_ids, starts, lengths = (
        template_ids[order],
        starts[order],
        (ends - starts)[order],
    )

    row_indices = np.searchsorted(np.flatnonzero(tokens == _END_OF_TEXT), starts)
    first_indices = starts - row_indices
    start, end = words.char_spans(first_indices, first_indices + lengths - 1)
    first_word = first_indices - words.offsets[row_indices]
    matches = to_struct_array(
        number=template_ids,
        first_word=first_word,
        n_words=lengths,
        start=start,
        end=end,
    )
    return to_struct_array(
        n_words=np.diff(words.offsets),
        matches=list_array_from_row_indices(matches, row_indices, len(texts)),
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches``, distinct ``labels`` and ``score`` per row.

    A template matches when all its mandatory words appear exactly and in order, separated only by
    its optional and replaceable regions. Words are runs of letters and digits, compared after ASCII
    lowercasing. The longest match at each start position is returned, including overlaps, with
    ``template``, ``label``, ``n_mandatory``, ``first_word``, ``n_words`` and the character offsets
    ``start`` and ``end``. ``score`` increases from 0 towards 1 with the largest ``n_mandatory``.
    Null and empty texts have no matches, and duplicate rows are scanned independently.
    """
    if not templates:
        raise ValueError("at least one template is needed")
    symbols: dict[bytes, int] = {}
    automata = [Automaton(template.markup, symbols) for template in templates]
    match_udf = text_udf(
        partial(_match_templates, automata, pa.array(list(symbols), pa.binary())),
        """struct<n_words: long, matches: array<
               struct<number: int, first_word: long, n_words: int, start: int, end: int>>>""",
    )
    template_metadata = {
        "template": [template.name for template in templates],
        "label": [template.label for template in templates],
        "n_mandatory": [automaton.n_mandatory for automaton in automata],
    }
    enriched_matches = transform(
        "found.matches",
        lambda match: struct(
            *(
                lit(values)[match["number"]].alias(name)
                for name, values in template_metadata.items()
            ),
            *(
                match[name].alias(name)
                for name in ("first_word", "n_words", "start", "end")
            ),
        ),
    )
    max_mandatory_sql = "zeroifnull(array_max(matches.n_mandatory))"
    return (
        docs.select("doc_id", match_udf(sanitised_text()).alias("found"))
        .select("doc_id", "found.n_words", enriched_matches.alias("matches"))
        .selectExpr(
            "*",
            "array_sort(array_distinct(matches.label)) AS labels",
            f"{max_mandatory_sql} / ({max_mandatory_sql} + {HALF_SCORE_WORDS}) AS score",
        )
    )
