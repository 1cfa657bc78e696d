"""Prefix-free parsing of a single text, and suffix sorting of a block of phrases.

See Boucher et al., "Prefix-free parsing for building big BWTs", 2019. Here, a *window* is a
substring of the minimum repeat length. Each window belongs to the phrase in which it starts.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

TRIGGER_BYTES = 8

_WINDOW_BATCH_SIZE = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class ParsingSettings:
    """Settings for the `window` size in bytes and the trigger rate (1 in `modulus` 8-byte strings).

    A phrase ends with the next trigger. If there is none within `reach`, the string with the
    minimum hash is used instead. In both cases the boundary depends only on the window's content,
    so identical windows are the same distance from the ends of their phrases.
    """

    window: int = 200
    modulus: int = 128

    def __post_init__(self):
        if self.window < TRIGGER_BYTES or self.modulus < 2:
            raise ValueError(
                f"a window has at least {TRIGGER_BYTES} bytes and a modulus is over 1"
            )

    @property
    def reach(self) -> int:
        """The number of leading byte positions in a window where its phrase's trigger can start."""
        return min(self.window * 2 // 3, self.window - TRIGGER_BYTES + 1)

    @property
    def core_bytes(self) -> int:
        """The number of bytes, starting at the trigger, covered by every window of a phrase."""
        return self.window - self.reach + 1

    def _triggers(self, text: bytes) -> np.ndarray:
        """Return the start offset of the phrase trigger for each window."""
        count = len(text) - self.window + self.reach
        # Rolling hash: read each 8-byte string as an integer and apply a multiplicative hash.
        hashes = np.ndarray(count, "<u8", text, strides=(1,)) * _HASH_MULTIPLIER
        hashes[hashes < 2**64 // self.modulus] = 0
        minima = hashes & ~_LOW_32_BITS_MASK | np.arange(count, dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & _LOW_32_BITS_MASK

    def phrases(self, text: bytes) -> list[list[int]]:
        """Parse `text` into phrases of the form `[core, context, start, lead, windows, copies]`.

        A phrase has `windows` windows beginning at `start`, which is `lead` bytes before the
        trigger. `context` hashes all the bytes they cover, and `core` hashes the `core_bytes`
        starting at the trigger. Consecutive identical phrases, as in periodic text, are run-length
        encoded with the count in `copies`.
        """
        phrases = []
        for offset in range(0, len(text) - self.window + 1, _WINDOW_BATCH_SIZE):
            phrases += self._phrases(
                text[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1], offset
            )
        return phrases

    def _phrases(self, text: bytes, offset: int) -> list[list[int]]:
        triggers = self._triggers(text)
        starts = [0, *(np.flatnonzero(triggers[1:] != triggers[:-1]) + 1).tolist()]
        stops = [*starts[1:], len(triggers)]
        digest = xxhash.xxh3_64_intdigest
        overlap = self.window - 1
        core_bytes = self.core_bytes
        phrases, previous_context = [], None
        for start, stop, trigger in zip(starts, stops, triggers[starts].tolist()):
            if (context := text[start : stop + overlap]) == previous_context:
                phrases[-1][-1] += 1
            else:
                core = digest(text[trigger : trigger + core_bytes])
                phrases.append(
                    [
                        core,
                        digest(context),
                        offset + start,
                        trigger - start,
                        stop - start,
                        1,
                    ]
                )
                previous_context = context
        return phrases


def suffix_ranks(words: list[bytes]) -> np.ndarray:
    """Compute the inverse suffix array of the concatenated words by prefix doubling.

    Each suffix stops at the end of its word, and equal suffixes share a rank.
    """
    lengths = np.array([len(word) for word in words])
    ranks = np.frombuffer(b"".join(words), np.uint8).astype(np.int64) + 1
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(ranks))
    prefix_length = 1
    while prefix_length < lengths.max():
        if ranks.max() >= 2**31:
            ranks = np.unique(ranks, return_inverse=True)[1] + 1
        next_ranks = np.where(
            remaining > prefix_length, np.roll(ranks, -prefix_length), 0
        )
        ranks = ranks * (ranks.max() + 1) + next_ranks
        prefix_length = 2 * prefix_length
    return np.unique(ranks, return_inverse=True)[1]


def _lcp_with_previous(strings: list[bytes]) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent strings."""
    lengths = np.array([len(string) for string in strings])
    positions = np.arange(lengths.max() + 1)
    padded = (
        np.array(strings, f"S{len(positions)}").view(np.uint8).reshape(len(strings), -1)
    )
    is_past_end = positions >= np.minimum(lengths[1:], lengths[:-1])[:, None]
    return np.argmax((padded[1:] != padded[:-1]) | is_past_end, axis=1)


def lcp_with_boundaries(strings: list[bytes]) -> np.ndarray:
    """Return each string's maximum LCP length with the first or last of the sorted `strings`."""
    lcp = _lcp_with_previous(strings)
    lcp_with_first = np.minimum.accumulate(np.r_[len(strings[0]), lcp])
    lcp_with_last = np.minimum.accumulate(np.r_[lcp, len(strings[-1])][::-1])[::-1]
    return np.maximum(lcp_with_first, lcp_with_last)


class BlockSuffixOrder:
    """Find duplicate windows in a block of phrases by comparing neighbours in suffix order.

    `tails` holds the bytes from each phrase's trigger onwards, and `heads` the bytes before it.
    Sorting the tails gives the suffix array of the parse. Windows are sorted by the rank of their
    phrase suffix in the dictionary's suffix array, then by the rank of the following parse suffix.

    Window i starts `offset[i]` bytes into `phrase[i]` and `lead[i]` bytes before its trigger.
    `repeated[i]` is true if it has a duplicate in the block, and `first[i]` is true if no duplicate
    precedes it.
    """

    def __init__(
        self,
        heads: list[bytes],
        tails: list[bytes],
        window_counts: np.ndarray,
        window_size: int,
    ):
        self.phrase = np.repeat(np.arange(len(heads)), window_counts)
        self.offset = (
            np.arange(len(self.phrase))
            - (np.cumsum(window_counts) - window_counts)[self.phrase]
        )
        self.lead = np.array([len(head) for head in heads])[self.phrase] - self.offset

        words = [head + tail[:TRIGGER_BYTES] for head, tail in zip(heads, tails)]
        dictionary = list(dict.fromkeys(words))
        starts = dict(zip(dictionary, np.cumsum([0, *map(len, dictionary)]).tolist()))
        dictionary_offsets = (
            np.array([starts[word] for word in words])[self.phrase] + self.offset
        )
        dictionary_rank = suffix_ranks(dictionary)[dictionary_offsets]

        parse_order = sorted(range(len(tails)), key=tails.__getitem__)
        parse_rank = np.argsort(parse_order)[self.phrase]
        # Two parse suffixes share their first n bytes if they match in row n of `classes`.
        lcp = np.r_[0, _lcp_with_previous([tails[i] for i in parse_order])]
        classes = np.cumsum(
            lcp < np.arange(window_size + 1)[:, None], axis=1, dtype=np.int32
        )
        tail_class = classes[window_size - self.lead, parse_rank]

        order = np.argsort(dictionary_rank * len(parse_order) + parse_rank)
        equals_previous = (np.diff(dictionary_rank[order]) == 0) & (
            np.diff(tail_class[order]) == 0
        )
        self.first = np.ones(len(order), bool)
        self.first[order[1:][equals_previous]] = False
        self.repeated = ~self.first
        self.repeated[order[:-1][equals_previous]] = True

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of true `mask` values within a phrase."""
        continues_run = mask[1:] & mask[:-1] & (self.offset[1:] > 0)
        run_starts = np.flatnonzero(mask & ~np.r_[False, continues_run])
        return (
            run_starts,
            np.flatnonzero(mask & ~np.r_[continues_run, False]) + 1 - run_starts,
        )
