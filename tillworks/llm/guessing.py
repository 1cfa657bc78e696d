"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns.

Costs are measured in bits (log2 of the number of guesses). The approach follows Wheeler,
"zxcvbn: Low-Budget Password Strength Estimation", 2016.
"""

import heapq
import re
import string
from array import array
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf, log2
from operator import attrgetter
from typing import NamedTuple

MAX_WORD_LENGTH = 24

_SEGMENT_BITS = 1.0
_MAX_REPEAT_UNIT_LENGTH = 8
_YEARS = range(1900, 2100)
# Maps leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = str.maketrans("4@310$57", "aaeiosst")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# US keyboard rows as (unshifted, shifted). Each row is offset half a key right of the one above.
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, col)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for col, key in enumerate(layer)
    if key != " "
}
_ADJACENT_OFFSETS = {(0, 1), (0, -1), (1, 0), (1, -1), (-1, 0), (-1, 1)}
_KEY_PAIR_OFFSETS = {
    (key, other_key): step
    for key, (row, col) in _KEY_POSITIONS.items()
    for other_key, (other_row, other_col) in _KEY_POSITIONS.items()
    if (step := (other_row - row, other_col - col)) in _ADJACENT_OFFSETS
}
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_PATTERN = re.compile(
    rf"{_DAY}([-/._]?){_MONTH}\1{_YEAR}|{_MONTH}([-/._]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-/._]?){_MONTH}\3{_DAY}"
)


class Segment(NamedTuple):
    """The span [`start`, `end`) of a value, with the `pattern` it matches and its cost in `bits`."""

    pattern: str
    start: int
    end: int
    bits: float


def _brute_force_bits(character: str) -> float:
    if character in string.digits:
        return log2(10)
    if character in string.ascii_letters:
        return log2(26 if character.islower() else 52)
    return log2(33 if character.isascii() else 100)


def _words(
    value: str, lowered: str, variant: str, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield dictionary matches, scored by rank plus capitalisation and leetspeak penalties."""
    for start in range(len(value)):
        for end in range(start + 2, min(start + MAX_WORD_LENGTH, len(value)) + 1):
            if rank := ranks.get(variant[start:end]):
                token = value[start:end]
                has_common_casing = token.istitle() or token.isupper()
                case_bits = 1 if has_common_casing else sum(map(str.isupper, token))
                leet_bits = sum(
                    a != b for a, b in zip(variant[start:end], lowered[start:end])
                )
                yield Segment("word", start, end, log2(rank) + case_bits + leet_bits)


def _match_dates(value: str) -> Iterator[Segment]:
    """Yield matches for years and for dates in any common order, with or without separators."""
    for start in (i for i, character in enumerate(value) if character in string.digits):
        for end in range(start + 4, min(start + 10, len(value)) + 1):
            token = value[start:end]
            if len(token) == 4 and token.isdecimal() and int(token) in _YEARS:
                yield Segment("date", start, end, log2(len(_YEARS)))
            elif _DATE_PATTERN.fullmatch(token):
                separator_choices = 1 if token.isdecimal() else 4
                yield Segment(
                    "date", start, end, log2(366 * len(_YEARS) * separator_choices)
                )


def _find_true_runs(flags: Iterable[bool]) -> Iterator[tuple[int, int]]:
    """Return the (start, end) span of each maximal run of true values."""
    return (run.span() for run in re.finditer(b"\x01+", bytes(flags)))


def _match_repeats(
    value: str, unit_length: int, ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield consecutive repeats of a unit, scored as its cost plus log2 of the repeat count."""
    for start, end in _find_true_runs(
        a == b for a, b in zip(value, value[unit_length:])
    ):
        if (repeats := (end - start) // unit_length + 1) > 1:
            bits = estimate_guess_cost(value[start : start + unit_length], ranks)[
                0
            ] + log2(repeats)
            yield Segment("repeat", start, start + repeats * unit_length, bits)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by starting key, length and turns."""
    steps = [_KEY_PAIR_OFFSETS.get(key_pair) for key_pair in pairwise(value)]
    for run_start, run_end in _find_true_runs(step is not None for step in steps):
        for start in range(run_start, run_end):
            directions = 1
            for step in range(start + 1, min(start + MAX_WORD_LENGTH, run_end)):
                directions += steps[step] != steps[step - 1]
                guesses = (
                    len(_KEY_POSITIONS)
                    / 2
                    * (step + 2 - start)
                    * len(_ADJACENT_OFFSETS) ** directions
                )
                yield Segment("walk", start, step + 2, log2(guesses))


def patterns(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Return all dictionary, date, repeat and keyboard-walk matches, ordered by start index."""
    lowered = value.translate(_LOWER_CASE)
    variants = dict.fromkeys((lowered, lowered.translate(_LEET_SUBSTITUTIONS)))
    unit_lengths = range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1)
    return heapq.merge(
        *(_words(value, lowered, variant, ranks) for variant in variants),
        _match_dates(value),
        *(_match_repeats(value, unit_length, ranks) for unit_length in unit_lengths),
        _match_keyboard_walks(value),
        key=attrgetter("start"),
    )


def estimate_guess_cost(
    value: str, ranks: Mapping[str, int]
) -> tuple[float, list[Segment]]:
    """Return the minimum cost of `value` and the segmentation that achieves it, in linear time.

    `ranks` maps lowercase dictionary words to one-based ranks. Unmatched characters are scored
    individually as brute force, and each segment adds a one-bit penalty. Matches are processed as
    a stream because a long value can have dozens of them per character.
    """
    # DP tables by prefix length: the minimum cost, and the start and pattern of the last segment.
    size = len(value) + 1
    costs = array("d", [inf]) * size
    starts = array("q", [0]) * size
    pattern_names = [""] * size
    costs[0] = 0.0

    def update_best(segment: Segment) -> None:
        pattern, start, end, bits = segment
        if (total := costs[start] + bits + _SEGMENT_BITS) < costs[end]:
            costs[end], starts[end], pattern_names[end] = total, start, pattern

    matches = patterns(value, ranks)
    next_match = next(matches, None)
    span = Segment("brute", 0, 0, inf)
    for i, character in enumerate(value):
        while next_match and next_match.start == i:
            update_best(next_match)
            next_match = next(matches, None)
        # Extend the current brute-force span, unless starting a new one here is cheaper.
        if costs[i] < costs[span.start] + span.bits:
            span = Segment("brute", i, i, 0.0)
        span = Segment(
            "brute", span.start, i + 1, span.bits + _brute_force_bits(character)
        )
        update_best(span)
    segments, end = [], len(value)
    while end:
        start = starts[end]
        segments.append(
            Segment(
                pattern_names[end],
                start,
                end,
                costs[end] - costs[start] - _SEGMENT_BITS,
            )
        )
        end = start
    return costs[-1], segments[::-1]
