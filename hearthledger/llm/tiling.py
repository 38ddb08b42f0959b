"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

_BASE = 1_000_003
_MODULUS = (1 << 61) - 1


def greedy_string_tiling(
    pattern: Sequence, text: Sequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Tile ``pattern`` with matches from ``text``, longest first, using each token at most once.

    Tokens are integers; ``None`` never matches. Returns tiles of at least ``min_length`` tokens as
    ``(pattern_start, text_start, length)``. Ties are broken by the earliest position in the
    pattern, then in the text.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while (
        length := _find_longest_match_length(pattern, text, min_length, max_length)
    ) >= min_length:
        for pattern_start, text_start in _find_matches(pattern, text, length):
            pattern[pattern_start : pattern_start + length] = text[
                text_start : text_start + length
            ] = [None] * length
            tiles.append((pattern_start, text_start, length))
        max_length = length - 1
    return tiles


def _find_longest_match_length(
    pattern: list, text: list, min_length: int, max_length: int
) -> int:
    """Binary search for the longest match length, returning ``min_length - 1`` if there is none."""
    best_length = min_length - 1
    trial_length = min_length
    while best_length < max_length:
        if next(_find_matches(pattern, text, trial_length), None):
            best_length = trial_length
        else:
            max_length = trial_length - 1
        trial_length = (best_length + max_length + 1) // 2
    return best_length


def _find_matches(pattern: list, text: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the starts of matching unmarked windows. The caller may mark tokens between yields."""
    starts_by_hash = defaultdict(list)
    for text_start, window_hash in reversed(list(_rolling_hashes(text, length))):
        starts_by_hash[window_hash].append(text_start)
    for pattern_start, window_hash in list(_rolling_hashes(pattern, length)):
        candidates = starts_by_hash.get(window_hash, [])
        while (
            candidates and None not in pattern[pattern_start : pattern_start + length]
        ):
            text_start = candidates.pop()
            if (
                text[text_start : text_start + length]
                == pattern[pattern_start : pattern_start + length]
            ):
                yield pattern_start, text_start


def _rolling_hashes(tokens: list, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window with no marked (``None``) token."""
    window_hash = 0
    run_length = 0
    outgoing_weight = pow(_BASE, length, _MODULUS)
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        window_hash = (window_hash * _BASE + token) % _MODULUS
        run_length = run_length + 1
        if run_length > length:
            window_hash = (
                window_hash - tokens[index - length] * outgoing_weight
            ) % _MODULUS
        if run_length >= length:
            yield index - length + 1, window_hash
