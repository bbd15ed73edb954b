"""License detection using finite automata compiled from template markup.

A template is license text with two kinds of markup. Text between ``<<beginOptional>>`` and
``<<endOptional>>`` may be omitted as a whole, and optional regions may be nested.
``<<var;name=holder;words=12>>`` matches any one to twelve words. All other words are mandatory.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from planledger.llm.license_templates import BASE_PHRASES, NOTICES

DEFAULT_VARIABLE_WORDS = 20

_MARKUP_PATTERN = re.compile(
    r"<<(beginOptional|endOptional|var)((?:;.*?)?)>>", re.DOTALL
)
_ATTRIBUTE_PATTERN = re.compile(r';\s*(\w+)="?([^;"]*)')
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()

_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "template": pa.int32(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


@dataclass
class _State:
    """An NFA state that advances on ``word``, or on any word if it belongs to a ``variable``."""

    word: bytes | None = None
    variable: str | None = None
    skips: list[int] = field(default_factory=list)


class TemplateAutomaton:
    """A linear NFA with one state per template word and epsilon transitions over optional parts."""

    def __init__(self, template: str):
        self._states = [_State()]
        self.mandatory: set[bytes] = set()
        optional_stack, cursor = [], 0
        for tag in _MARKUP_PATTERN.finditer(template):
            self._add_wording(
                template[cursor : tag.start()], optional=bool(optional_stack)
            )
            cursor = tag.end()
            if tag[1] == "var":
                self._add_variable(dict(_ATTRIBUTE_PATTERN.findall(tag[2])))
            elif tag[1] == "beginOptional":
                optional_stack.append(self._final)
            elif optional_stack:
                self._skip(optional_stack.pop())
            else:
                raise ValueError(
                    f"An optional region ends without a beginning in: {template}"
                )
        self._add_wording(template[cursor:], optional=bool(optional_stack))
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"Regions must be closed and some wording mandatory in: {template}"
            )

        self._reachable: dict[int, list[int]] = {}
        for state_id, state in reversed(list(enumerate(self._states))):
            closure = (
                reachable_id
                for target in state.skips
                for reachable_id in self._reachable[target]
            )
            self._reachable[state_id] = sorted({state_id, *closure})
        self._first_words = {
            self._states[state_id].word for state_id in self._reachable[0]
        }

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, dict[str, str]]]:
        """Yield (start, inclusive end, variables) for non-overlapping leftmost-longest matches."""
        first_words, next_start = self._first_words, 0
        starts_with_variable = None in first_words
        for start in [
            i
            for i, word in enumerate(words)
            if starts_with_variable or word in first_words
        ]:
            if start >= next_start and (match := self._longest_match(words, start)):
                next_start, captures = match
                variables: dict[str, list[str]] = {}
                for name, word in captures:
                    variables.setdefault(name, []).append(word.decode(errors="replace"))
                yield start, next_start - 1, {
                    name: " ".join(parts) for name, parts in variables.items()
                }

    def _longest_match(
        self, words: list[bytes], position: int
    ) -> tuple[int, tuple] | None:
        """Simulate the NFA from ``position``, tracking variable captures for each active state."""
        active_states = dict.fromkeys(self._reachable[0], ())
        longest = None
        while active_states and position < len(words):
            word, next_states = words[position], {}
            position += 1
            for state_id, captures in active_states.items():
                state = self._states[state_id]
                if state.variable is not None:
                    captures = (*captures, (state.variable, word))
                elif state.word != word:
                    continue
                for target in self._reachable[state_id + 1]:
                    if target not in next_states or len(captures) < len(
                        next_states[target]
                    ):
                        next_states[target] = captures
            active_states = next_states
            if self._final in active_states:
                longest = position, active_states[self._final]
        return longest

    @property
    def _final(self) -> int:
        return len(self._states) - 1

    def _add_wording(self, text: str, optional: bool) -> None:
        for word in _words(text.encode()):
            self._states[-1].word = word
            self._states.append(_State())
            if not optional:
                self.mandatory.add(word)

    def _add_variable(self, attributes: dict[str, str]) -> None:
        first_state_id = self._final
        for _ in range(int(attributes.get("words", DEFAULT_VARIABLE_WORDS))):
            self._states[-1].variable = attributes.get("name", "")
            self._states.append(_State())
        for state_id in range(first_state_id + 1, self._final):
            self._skip(state_id)

    def _skip(self, source: int) -> None:
        if source < self._final:
            self._states[source].skips.append(self._final)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = (*BASE_PHRASES, *NOTICES),
) -> DataFrame:
    """Scan each row's full ``text`` for licenses and set ``n_words``, ``matches`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A-Z lowercased.
    Each match has zero-based ``start`` and ``end`` word positions, a ``label``, the ``template``
    index, and the captured variables in ``fields``. The score is the fraction of words covered by
    a match. A null or empty text has no words, no matches and a score of 0.
    """
    automata = [(label, TemplateAutomaton(template)) for label, template in templates]

    def scan_text(text: bytes | None) -> dict:
        words = _words(text or b"")
        vocabulary = set(words)
        matches = [
            (start, end, label, template_idx, list(variables.items()))
            for template_idx, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= vocabulary
            for start, end, variables in automaton.matches(words)
        ]
        return {"n_words": len(words), "matches": sorted(matches)}

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], _SCAN_RESULT_TYPE)

    result = scan_batch(F.col("text").cast("binary"))
    scanned = documents.withColumns(
        {"n_words": result.n_words, "matches": result.matches}
    )
    matched_positions = F.flatten(
        F.transform("matches", lambda match: F.sequence(match.start, match.end))
    )
    coverage = F.try_divide(F.size(F.array_distinct(matched_positions)), "n_words")
    return scanned.withColumn("score", F.coalesce(coverage, F.lit(0.0)))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()
