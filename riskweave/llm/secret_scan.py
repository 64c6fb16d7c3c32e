"""Secret detection using a single deterministic finite automaton (DFA) for all rules.

A reverse pass over the bytes finds the match starts for every rule, at a cost independent of the
number of rules. Only the matches are then scanned forwards to find their end offsets. The scan is
map-only and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskweave.llm.arrays import join_as_bytes
from riskweave.llm.automaton import BOUNDARY, build_anchored_dfa, build_reverse_dfa
from riskweave.llm.corpus import doc_id, map_batches, sanitised_text
from riskweave.llm.spans import SPANS_TYPE

SCAN_BYTES = 1 << 21


class Rule(NamedTuple):
    """A secret detection rule. Matches of ``pattern`` must also fully match ``confirm``, if set.

    Prefer length limits in ``confirm``: counted repetition in ``pattern`` multiplies DFA states.
    """

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""
)
_URL_SAFE = "[A-Za-z0-9_-]"
_PEM_BOUNDARY = "[A-Z ]*PRIVATE KEY( BLOCK)?-----"

# Credential assignments, cloud access key IDs and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", f"AIza{_URL_SAFE}+", f"AIza{_URL_SAFE}{{35}}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", "[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", rf"eyJ{_URL_SAFE}+\.eyJ{_URL_SAFE}+\.{_URL_SAFE}+"),
    Rule("bearer", "Bearer [A-Za-z0-9._~+/=-]+", "Bearer [A-Za-z0-9._~+/=-]{20,}"),
    Rule("url_login", "://[A-Za-z0-9._%-]+:[A-Za-z0-9._%!$*+=~-]+@"),
    Rule(
        "private_key",
        rf"-----BEGIN {_PEM_BOUNDARY}([A-Za-z0-9+/=\r\n ]*-----END {_PEM_BOUNDARY})?",
    ),
)


class Scanner:
    """A secret scanner that compiles its rules into DFA transition tables."""

    def __init__(self, rules: Sequence[Rule]):
        patterns = [rule.pattern for rule in rules]
        self.kinds = [rule.kind for rule in rules]
        self.starts = build_reverse_dfa(patterns)
        self.ends = build_anchored_dfa(
            patterns + [rule.confirm or rule.pattern for rule in rules]
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's ``kind, start, end`` code point spans, sorted by start, then rule."""
        data, text_starts = join_as_bytes(texts, BOUNDARY)
        continuation_offsets = np.flatnonzero(
            np.frombuffer(data, np.uint8) & 0xC0 == 0x80
        )

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        rows = np.searchsorted(text_starts, starts, "right") - 1
        offsets = to_code_point_offsets(
            np.stack([starts, ends])
        ) - to_code_point_offsets(text_starts[rows])
        spans_by_row = [[] for _ in range(len(texts))]
        for row, rule_id, (start, end) in zip(rows, rule_ids, offsets.T.tolist()):
            spans_by_row[row].append((self.kinds[rule_id], start, end))
        return spans_by_row

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.starts.states_after(np.frombuffer(data, np.uint8)[::-1])[::-1]
        candidate_starts = np.flatnonzero((self.starts.accepts != 0)[states])
        rule_masks = self.starts.accepts[states[candidate_starts]]
        for rule_id in range(len(self.kinds)):
            end = 0
            for start in candidate_starts[rule_masks >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end, confirmed = self._longest(data, start, rule_id)
                    if confirmed:
                        yield start, rule_id, end

    def _longest(self, data: bytes, offset: int, rule_id: int) -> tuple[int, bool]:
        transitions, accepts = self.ends
        dead_state = transitions.item(0, ord(BOUNDARY))
        state, end, accept_mask = 0, offset, 0
        while (state := transitions.item(state, data[offset])) != dead_state:
            offset += 1
            if accepts.item(state) >> rule_id & 1:
                end, accept_mask = offset, accepts.item(state)
        return end, bool(accept_mask >> (len(self.kinds) + rule_id) & 1)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Scan each row's full text for secrets and return ``doc_id, spans``.

    Spans are sorted by start, then rule. Each rule yields non-overlapping leftmost-longest matches;
    spans from different rules may overlap. Null or empty text has no spans. Rows with a null or
    duplicate ``doc_id`` are scanned normally. Text length is unlimited, extra columns are ignored,
    and empty input produces empty output.
    """
    scanner = Scanner(rules)
    return map_batches(
        docs.select(doc_id(), sanitised_text()),
        lambda batch: (batch["doc_id"], scanner.spans(batch["text"])),
        f"doc_id long, spans {SPANS_TYPE}",
        SCAN_BYTES,
    )
