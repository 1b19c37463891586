"""Suffix sorting by recursive induction over disk-backed priority queues.

A suffix is *falling* if it is larger than the suffix after it, else *rising*.  Once the
rising suffixes that follow a falling one (the valleys) are sorted, every other suffix can be
put in order from the suffix after it: read the sorted ones in order, and queue the suffix
before each under its first symbol.  The queue yields by symbol, then by arrival, which is
exactly the order of the suffixes.  The valleys themselves are sorted by naming the text
between them and sorting the shorter text of names in the same way.

The queue carries tuples: the suffix and the length of the prefix it shares with its
predecessor.  It keeps them in files once they outgrow ``IN_MEMORY``, and whole batches of
equal symbols are read and written at a time.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Bytes that one array may hold in memory; larger ones are files mapped into it.
IN_MEMORY = 64 << 20
#: So many names are sorted directly, by doubling the length compared; more by recursion.
SMALL = 8_000_000
_FAR = np.int16(32767)


def _scratch(n: int, kind) -> np.ndarray:
    if n * np.dtype(kind).itemsize <= IN_MEMORY:
        return np.empty(n, kind)
    with tempfile.TemporaryFile() as file:  # the mapping keeps the file until it goes
        return np.memmap(file, kind, "w+", shape=n)


class SuffixQueue:
    """Priority queue of (suffix, common prefix): by first symbol, then by arrival."""

    def __init__(self, counts: np.ndarray, with_prefix: bool):
        self.start = np.concatenate([[0], np.cumsum(counts)])
        self.end = self.start[:-1].copy()
        self.suffix = _scratch(int(self.start[-1]), np.int32)
        self.prefix = _scratch(int(self.start[-1]), np.int16) if with_prefix else None

    def push(self, symbols: np.ndarray, suffixes: np.ndarray, prefixes: np.ndarray | None) -> None:
        """``symbols`` ascend; equal ones keep their order."""
        first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        sizes = np.diff(np.append(first, len(symbols)))
        slots = np.repeat(self.end[symbols[first]] - first, sizes) + np.arange(len(symbols))
        self.suffix[slots] = suffixes
        if prefixes is not None:
            self.prefix[slots] = prefixes
        self.end[symbols[first]] += sizes


def _induce(text, chosen, seeds, shared, symbols, run, most):
    """Sort the suffixes at ``chosen`` from the sorted ``seeds``.

    ``shared`` holds the prefix each seed shares with the seed before, or is None: then no
    prefixes are carried.  Returns the suffixes in order and their shared prefixes.
    """
    queue = SuffixQueue(np.bincount(text[chosen], minlength=symbols), shared is not None)
    edges = np.searchsorted(text[seeds], np.arange(symbols + 1))
    # Per symbol, the shortest prefix shared since the last suffix queued under it.
    since = np.zeros(symbols, np.int16)

    def pass_on(suffixes, prefixes):
        at = np.flatnonzero((suffixes > 0) & chosen[suffixes - 1])
        if len(at):
            before = suffixes[at] - 1
            symbol = text[before]
            order = np.argsort(symbol, kind="stable")
            at, before, symbol = at[order], before[order], symbol[order]
        if prefixes is None:
            if len(at):
                queue.push(symbol, before, None)
            return
        if not len(at):
            np.minimum(since, prefixes.min(), out=since)
            return
        new = np.concatenate([[True], symbol[1:] != symbol[:-1]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        begin = np.where(new, 0, np.roll(at, 1) + 1)
        padded = np.append(prefixes, _FAR)
        lows = np.minimum.reduceat(padded, np.stack([begin, at + 1], 1).ravel())[::2]
        lows[first] = np.minimum(lows[first], since[symbol[first]])
        queue.push(symbol, before, np.minimum(lows + 1, most).astype(np.int16))
        after = np.minimum.accumulate(padded[::-1])[::-1]
        np.minimum(since, after[0], out=since)
        since[symbol[first]] = after[at[last] + 1]

    for c in np.flatnonzero((np.diff(queue.start) > 0) | (np.diff(edges) > 0)):
        begin = done = int(queue.start[c])
        while done < queue.end[c]:  # suffixes that start with the symbol twice arrive meanwhile
            end = int(queue.end[c])
            prefixes = None
            if shared is not None:
                if done == begin:
                    queue.prefix[begin] = 0
                prefixes = queue.prefix[done:end]
            pass_on(queue.suffix[done:end], prefixes)
            done = end
        a, b = edges[c], edges[c + 1]
        if a < b:
            prefixes = None
            if shared is not None:
                prefixes = shared[a:b].copy()
                prefixes[0] = min(run[queue.suffix[done - 1]], run[seeds[a]], most) if done > begin else 0
            pass_on(seeds[a:b], prefixes)
    return queue.suffix, queue.prefix


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Symbols shared by the suffixes at ``a`` and ``b``, counted up to ``most``."""
    padded = np.concatenate([text, np.zeros(most + 36, np.uint16)])
    out = np.zeros(len(a), np.int16)
    left = np.arange(len(a))
    for words in (8, -(-most // 4)):  # four symbols to a word; few pairs need the long look
        rows = np.lib.stride_tricks.as_strided(
            np.ndarray(len(text), "<u8", padded, strides=(2,)), (len(text), words), (2, 8)
        )
        rest = []
        for i in range(0, len(left), 4096):
            at = left[i : i + 4096]
            differ = rows[a[at]] ^ rows[b[at]]
            word = np.argmax(differ != 0, 1)
            x = differ[np.arange(len(at)), word]
            symbol = np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) // 16
            out[at] = np.where(x == 0, most, np.minimum(word * 4 + symbol, most))
            rest.append(at[x == 0])
        left = np.concatenate(rest) if rest else left[:0]
    return out


def _rising(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which suffixes rise, and how often each repeats its first symbol."""
    starts = np.concatenate([[0], np.flatnonzero(text[1:] != text[:-1]) + 1])
    ends = np.append(starts[1:], len(text))
    rises = np.append(text[starts[1:]] > text[starts[:-1]], True)
    left = np.repeat(ends.astype(np.int32), ends - starts) - np.arange(len(text), dtype=np.int32)
    return np.repeat(rises, ends - starts), left


def _both_ways(text, rises, run, valleys, shared, symbols, most):
    """Falling suffixes in ascending, rising ones in descending order, with shared prefixes."""
    falling, low = _induce(text, ~rises, valleys, shared, symbols, run, most)
    peak = (falling > 0) & rises[falling - 1]
    at = np.flatnonzero(peak)
    between = None
    if low is not None:
        # Prefix shared by neighbouring peaks: the shortest of those between them.
        between = np.minimum.reduceat(np.append(low, _FAR), at + 1)[:-1] if len(at) else low[:0]
        between = np.append(between, np.int16(0))[::-1]
    chosen = rises.copy()
    chosen[-1] = False  # the end mark
    mirrored = (symbols - 1 - text.astype(np.int32)).astype(np.uint16)
    return (falling, low), _induce(mirrored, chosen, falling[at][::-1], between, symbols, run, most)


def _by_doubling(names: np.ndarray, most: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``most`` names at least."""
    order = np.argsort(names, kind="stable")
    rank = np.empty(len(names), np.int64)  # where the group of equal suffixes starts in order
    new = np.concatenate([[True], names[order[1:]] != names[order[:-1]]])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(names)), 0))
    step = 1
    while step < most:
        start = np.append(np.flatnonzero(new), len(names))
        tied = np.flatnonzero(np.repeat(np.diff(start) > 1, np.diff(start)))
        if not len(tied):
            break
        at = order[tied]
        after = at + step
        key = np.where(after < len(names), rank[np.minimum(after, len(names) - 1)] + 1, 0)
        by = np.argsort(rank[at] * (len(names) + 1) + key, kind="stable")
        order[tied], key, group = at[by], key[by], rank[at]
        new[tied] = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        rank[order[tied]] = np.maximum.accumulate(np.where(new, np.arange(len(names)), 0))[tied]
        step *= 2
    return order


def sort_valleys(text: np.ndarray, rises: np.ndarray, run: np.ndarray, symbols: int, most: int) -> np.ndarray:
    """The valleys of ``text`` in the order of their suffixes."""
    is_valley = np.concatenate([[False], rises[1:] & ~rises[:-1]])
    valleys = np.flatnonzero(is_valley).astype(np.int32)
    seeds = valleys[np.argsort(text[valleys], kind="stable")]
    _, (rising, _) = _both_ways(text, rises, run, seeds, None, symbols, most)
    rising = rising[::-1]
    order = np.concatenate([valleys[-1:], rising[is_valley[rising]]])
    length = np.zeros(len(text), np.int32)
    length[valleys[:-1]] = np.diff(valleys) + 1
    same = length[order[1:]] == length[order[:-1]]
    i = np.flatnonzero(same)
    need = np.minimum(length[order[i]], most)
    same[i] = common_prefix(text, order[i], order[i + 1], most) >= need
    names = np.concatenate([[0], np.cumsum(~same)])
    if names[-1] + 1 == len(order):
        return order
    name = np.zeros(len(text), np.int32)
    name[order] = names
    if len(valleys) <= SMALL:
        return valleys[_by_doubling(name[valleys], most // 2 + 1)]
    # Two digits to a name keep the number of symbols small on every level.
    base = int(np.sqrt(names[-1])) + 1
    digits = np.stack(np.divmod(name[valleys].astype(np.int64), base), 1).ravel() + 1
    sorted_names = sort_suffixes(np.append(digits, 0).astype(np.uint16), base + 2, most)
    return valleys[sorted_names[(sorted_names % 2 == 0) & (sorted_names < 2 * len(valleys))] // 2]


def sort_suffixes(text: np.ndarray, symbols: int, most: int) -> np.ndarray:
    """All suffixes of ``text`` in order; its last symbol is 0 and occurs only there.
    Suffixes that share more than ``most`` symbols may stand in either order."""
    rises, run = _rising(text)
    valleys = sort_valleys(text, rises, run, symbols, most)
    (falling, _), (rising, _) = _both_ways(text, rises, run, valleys, None, symbols, most)
    both = np.concatenate([[len(text) - 1], falling, rising[::-1]]).astype(np.int32)
    return both[np.argsort(text[both] * np.uint32(2) + rises[both], kind="stable")]


def repeated_starts(texts: list[bytes], size: int) -> np.ndarray:
    """Where in the concatenated ``texts`` a string of ``size`` bytes starts that also starts
    elsewhere.  Strings never cross from one text into the next."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    bytes_ = np.frombuffer(b"".join(texts), np.uint8)
    # Symbols: 0 ends everything, 1 ends a text, 2 to 257 are bytes.
    at = np.arange(len(bytes_)) + np.repeat(np.arange(len(texts)), lengths)
    text = np.ones(len(bytes_) + len(texts) + 1, np.uint16)
    text[at] = bytes_.astype(np.uint16) + 2
    text[-1] = 0
    rises, run = _rising(text)
    valleys = sort_valleys(text, rises, run, 258, size)
    shared = np.zeros(len(valleys), np.int16)
    shared[1:] = common_prefix(text, valleys[1:], valleys[:-1], size)
    found = np.zeros(len(text), bool)
    for suffixes, prefixes in _both_ways(text, rises, run, valleys, shared, 258, size):
        same = np.flatnonzero(prefixes >= size)
        found[suffixes[same]] = True
        found[suffixes[same - 1]] = True
    # One symbol repeated: a falling and a rising suffix may share it all.
    long = np.flatnonzero(run >= size)
    found[long[np.bincount(text[long], minlength=258)[text[long]] > 1]] = True
    starts = np.flatnonzero(found[at])
    return starts[starts + size <= ends[np.searchsorted(ends, starts, "right")]]
