"""K-way merge of sorted string runs that skips already known common prefixes (Ng and Kakehi, 2008)."""

from collections.abc import Iterator, Sequence
from typing import Any

# Longest common prefix (LCP) length with the previous string, the string itself, and an arbitrary label.
Entry = tuple[int, bytes, Any]

_EXHAUSTED = -1, b"", None


def front_decode(
    lcps: Sequence[int], lengths: Sequence[int], tails: bytes, first_label: int = 0
) -> Iterator[Entry]:
    """Decode a front-coded run, which omits each string's LCP with the previous one, into numbered entries."""
    string, offset = b"", 0
    for label, (lcp, length) in enumerate(zip(lcps, lengths, strict=True), first_label):
        end = offset + length - lcp
        string = string[:lcp] + tails[offset:end]
        offset = end
        yield lcp, string, label


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs using an LCP-aware loser tree.

    No string may be a proper prefix of another; a terminator byte guarantees this.

    Each node stores the loser of its comparison and the loser's LCP with the winner. The string that replaces the
    overall winner also carries its LCP with that winner. Of two such strings, the one with the longer LCP sorts
    first, so bytes are compared only when the LCPs are equal, starting after the common prefix.
    """
    if not runs:
        return
    num_runs = len(runs)
    strings = [b""] * num_runs
    labels = [None] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs
    run, next_unread_run = 0, num_runs - 1
    while True:
        lcp, strings[run], labels[run] = next(runs[run], _EXHAUSTED)
        node = (num_runs + run) >> 1
        while node and (other_run := losers[node]) is not None:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                current, other = strings[run], strings[other_run]
                if current[other_lcp:] == other[other_lcp:]:
                    loser_lcps[node] = len(current)
                else:
                    while current[other_lcp] == other[other_lcp]:
                        other_lcp += 1
                    loser_lcps[node] = other_lcp
                    if other[other_lcp] < current[other_lcp]:
                        losers[node], run = run, other_run
            node >>= 1

        if node:
            # During initialization, store the first run to reach a node until the other subtree has a winner.
            losers[node], loser_lcps[node], run, next_unread_run = (
                run,
                lcp,
                next_unread_run,
                next_unread_run - 1,
            )
        elif lcp < 0:
            return
        else:
            yield lcp, strings[run], labels[run]
