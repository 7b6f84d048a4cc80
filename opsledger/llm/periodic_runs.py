"""Find where a text repeats itself word for word without a break, and collapse such runs.

A suffix automaton of the words has a state for every group of sequences that end at the
same places, and its suffix links form a tree in which the states of all sequences that end
at a word lie on one path to the root.  Words are appended one by one.  Each takes its path
over, as an access in a link-cut tree does; the pieces it takes from earlier words tell when
the longest sequences last ended.  A sequence that is at least as long as the distance to
its last end stands there twice in a row; where that stops, a run is complete.

Only words in sequences that a text holds twice are appended, as all runs consist of those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACED, hashed_words, in_pieces, mixed

#: Fewest words of a run.
MIN_LENGTH = 12

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.binary())])
_FOUND_DDL = "runs array<struct<start: long, length: long, period: long>>, collapsed binary"


def _suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """Parent and longest sequence of each automaton state, and the state of each prefix.

    State 0 is that of the empty sequence; as a parent it means none."""
    follow, link, longest, prefixes = [{}], [-1], [0], []
    last = 0
    for word in words:
        new = len(follow)
        follow.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state >= 0:
            known = follow[state][word]
            if longest[known] > longest[state] + 1:
                # Its shorter sequences end in more places from now on.
                short = len(follow)
                follow.append(follow[known].copy())
                longest.append(longest[state] + 1)
                link.append(link[known])
                link[known] = short
                while state >= 0 and follow[state].get(word) == known:
                    follow[state][word] = short
                    state = link[state]
                known = short
            link[new] = known
        prefixes.append(new)
        last = new
    link[0] = 0
    return link, longest, prefixes


class LastEnds:
    """For each state, where its sequences ended last: the paths of a link-cut tree.

    A path is a splay tree by depth.  All of its states were last taken over by the same
    word, which is kept at the tree's root."""

    def __init__(self, parent: list[int]):
        self.up = parent[:]
        self.shallower, self.deeper = [0] * len(parent), [0] * len(parent)
        self.last = [-1] * len(parent)

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, lower, upper = self.up, self.shallower, self.deeper
        while True:
            y = up[x]
            if not y or (lower[y] != x and upper[y] != x):
                return
            z = up[y]
            inner = z and (lower[z] == y or upper[z] == y)
            if inner and (lower[y] == x) == (lower[z] == y):
                self._rotate(y, z)
                self._rotate(x, y)
            else:
                self._rotate(x, y)
                if inner:
                    self._rotate(x, z)

    def _rotate(self, x: int, y: int) -> None:
        """Lift ``x`` above its parent ``y``."""
        up, lower, upper = self.up, self.shallower, self.deeper
        z = up[y]
        if lower[y] == x:
            child = lower[y] = upper[x]
            upper[x] = y
        else:
            child = upper[y] = lower[x]
            lower[x] = y
        if child:
            up[child] = y
        up[x], up[y] = z, x
        if z and lower[z] == y:
            lower[z] = x
        elif z and upper[z] == y:
            upper[z] = x
        else:
            self.last[x] = self.last[y]

    def take_over(self, state: int, end: int) -> list[tuple[int, int]]:
        """Let ``end`` be the last end of all states up to the root.

        Returns the deepest state of each piece taken from an earlier end, with that end."""
        taken, below, x = [], 0, state
        while x:
            self._splay(x)
            before = self.last[x]
            if before >= 0:
                taken.append((x, before))
            if self.deeper[x]:
                self.last[self.deeper[x]] = before
            self.deeper[x] = below
            below, x = x, self.up[x]
        self.last[below] = end
        return taken


def runs_in(words: list, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """All runs as start, length and smallest period: longest stretches in which words a period
    apart are equal, of at least ``min_length`` words and two periods."""
    parent, longest, prefixes = _suffix_tree(words)
    ends, runs, n = LastEnds(parent), [], len(words)
    for end, state in enumerate(prefixes):
        for shared, before in ends.take_over(state, end):
            period, length = end - before, longest[shared] + end - before
            if length >= max(min_length, 2 * period) and (
                    end + 1 == n or words[end + 1] != words[end + 1 - period]):
                runs.append((end - length + 1, length, period))
    return runs


def _repeated_stretches(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text, the stretches of words in sequences of ``size`` that it holds twice: starts and ends."""
    found = []
    for part in hashed_words(texts, SPACED):
        start, window = part.windows(size)
        owner = part.text_of_word()
        key = mixed(window + owner[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, inverse, times = np.unique(key, return_inverse=True, return_counts=True)
        again = start[times[inverse] > 1]
        edges = np.zeros(len(owner) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + size, -1)
        covered = np.cumsum(edges[:-1]) > 0
        for low, high in zip(part.starts, part.starts[1:]):
            changes = np.flatnonzero(np.diff(np.concatenate([[False], covered[low:high], [False]])))
            found.append(changes.reshape(-1, 2))
    return found


def collapsed_words(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    kept = np.cumsum(edges[:-1]) == 0
    return words if kept.all() else [words[i] for i in np.flatnonzero(kept)]


def find_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id``, ``runs`` by start and period, and the ``collapsed`` text of every document.

    Words are what stands between ASCII white space, numbered from 0.  The collapsed text has one
    period of each run, and one space between words.  Null and empty texts have no runs and give an
    empty one.  Repeated rows are searched each; other columns aren't carried along."""
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for text, stretches in zip(texts, _repeated_stretches(texts, max(1, min_length // 2))):
            words = (text.as_py() or "").encode().split()
            runs = sorted(((int(low) + start, length, period) for low, high in stretches
                           for start, length, period in runs_in(words[low:high], min_length)),
                          key=lambda run: (run[0], run[2]))
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                         "collapsed": b" ".join(collapsed_words(words, runs))})
        return pa.array(rows, _FOUND)

    return documents.select("doc_id", in_pieces(found, _FOUND_DDL, "text").alias("found")).select(
        "doc_id", "found.runs", F.decode("found.collapsed", "UTF-8").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one (the first of these, then that of the smallest period), and
    digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
