"""Document fingerprints that tell which paragraphs of two versions differ.

A fingerprint is an invertible Bloom lookup table of paragraph digests.  Every
digest is added to one cell in each of three rows.  Subtracting two tables
cancels what the documents share, and the rest is peeled off cell by cell:
a cell with one digest names it, and taking it out frees others.  If peeling
gets stuck, larger tables are tried.  A table holds enough cells to be peeled
on its own, so it can be brought to any size later.
"""

from __future__ import annotations

import base64
import re
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
CHECK_BITS = np.uint64(16)
LONG = 160  # bytes of a paragraph, from which on it is cut
WORD = re.compile(rb"\S{1,80}+\s*+")  # very long words are cut
OPENING = re.compile(rb"(?:\S{1,80}+\s*+){0,8}+")
PIECE = re.compile(rb"(?:\S{1,80}+\s*+){1,8}+|\s++")
AT_ONCE = 500  # documents whose tables are held side by side
MOST_TURNS = 300  # of peeling; a table that takes longer counts as stuck


def with_check(values: np.ndarray) -> np.ndarray:
    """Digests whose last 16 bits follow from the others.

    Sums of several digests fail this check, so a cell tells by itself
    whether it holds a single one.
    """
    high = values >> CHECK_BITS
    return high << CHECK_BITS | (high * SPREAD[0] ^ high >> np.uint64(7)) * SPREAD[1] >> np.uint64(48)


def paragraphs(text: str | None) -> Iterator[bytes]:
    """Lines and sentences of ``text``, the long ones in pieces of eight words.

    The first words of a text stand alone, so that versions of a text with a
    single short sentence still have something in common.
    """
    whole = (text or "").encode().replace(b". ", b".\n").lstrip(b"\n")
    first, _, others = whole.partition(b"\n")
    opening = OPENING.match(first)[0]
    yield from WORD.findall(opening)
    for paragraph in filter(None, (first[len(opening):], *others.split(b"\n"))):
        if len(paragraph) < LONG:
            yield paragraph
        else:
            yield from PIECE.findall(paragraph)


def paragraph_digests(text: str | None) -> np.ndarray:
    """Distinct digests of the paragraphs of ``text``.

    The second, third, ... copy of a paragraph has a digest of its own.
    """
    seen: Counter = Counter()
    values = []
    for paragraph in paragraphs(text):
        values.append(xxhash.xxh64_intdigest(paragraph, seen[paragraph]))
        seen[paragraph] += 1
    return np.unique(with_check(np.array(values, dtype=np.uint64)))


class Tables:
    """Lookup tables of many documents side by side, worked on together.

    A table has three rows of ``2**bits`` cells; each cell holds the number of
    its digests and their combination by exclusive or.
    """

    def __init__(self, bits: np.ndarray, counts: np.ndarray | None = None, sums: np.ndarray | None = None) -> None:
        self.bits = bits.astype(np.int64)
        ends = np.cumsum(3 << self.bits)
        self.starts = ends - (3 << self.bits)
        cells = int(ends[-1]) if len(ends) else 0
        self.counts = np.zeros(cells, np.int8) if counts is None else counts
        self.sums = np.zeros(cells, np.uint64) if sums is None else sums

    def put(self, cells: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> None:
        np.add.at(self.counts, cells, counts)
        np.bitwise_xor.at(self.sums, cells, sums)

    def add(self, owners: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        """Add digests to their documents' tables, or take them out."""
        bits, starts = self.bits[owners], self.starts[owners]
        for row, spread in enumerate(SPREAD):
            column = digests * spread >> (64 - bits).astype(np.uint64)
            self.put(starts + (row << bits) + column.astype(np.int64), signs, digests)

    def places(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Owner, row and column of every cell."""
        owners = np.repeat(np.arange(len(self.bits)), 3 << self.bits)
        within = np.arange(len(owners)) - self.starts[owners]
        row = within >> self.bits[owners]
        return owners, row, within - (row << self.bits[owners])

    def merge(self, other: Tables, sign: int) -> None:
        """Add or subtract tables of the same or a larger size, cell by cell."""
        owners, row, column = other.places()
        column >>= (other.bits - self.bits)[owners]
        self.put(self.starts[owners] + (row << self.bits[owners]) + column, sign * other.counts, other.sums)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Empty the tables; the digests found, as owners, digests and signs.

        The last result numbers the documents whose tables got stuck.
        """
        owners, row, _ = self.places()
        rows = [np.flatnonzero(row == r) for r in range(3)]
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int8))]
        idle = 0
        for turn in range(MOST_TURNS):
            cells = rows[turn % 3]  # one row at a time, so that no digest is found twice
            cells = cells[np.abs(self.counts[cells]) == 1]
            cells = cells[with_check(self.sums[cells]) == self.sums[cells]]
            idle = 0 if len(cells) else idle + 1
            if idle == 3:
                break
            found.append((owners[cells], self.sums[cells], self.counts[cells]))
            self.add(found[-1][0], found[-1][1], -found[-1][2])
        stuck = np.unique(owners[(self.counts != 0) | (self.sums != 0)])
        return *map(np.concatenate, zip(*found)), stuck


def bits_for(digests: np.ndarray) -> np.ndarray:
    """Smallest table sizes that so many digests may be peeled from."""
    return np.ceil(np.log2(np.maximum(2, digests / 2 + 1))).astype(np.int64)


def fingerprint_texts(texts: list[str | None]) -> list[str]:
    """For each text the smallest table that can be peeled, as base64 text."""
    digests = [paragraph_digests(t) for t in texts]
    sizes = np.array([len(d) for d in digests], dtype=np.int64)
    bits, out = bits_for(sizes), [""] * len(texts)
    waiting = np.arange(len(texts))
    while len(waiting):
        tables = Tables(bits[waiting])
        tables.add(np.repeat(np.arange(len(waiting)), sizes[waiting]), np.concatenate([digests[i] for i in waiting]),
                   np.ones(sizes[waiting].sum(), np.int8))
        counts, sums = tables.counts.copy(), tables.sums.copy()
        stuck = tables.peel()[-1]
        for k in np.setdiff1d(np.arange(len(waiting)), stuck):
            cells = slice(tables.starts[k], tables.starts[k] + (3 << tables.bits[k]))
            head = struct.pack("<BI", tables.bits[k], sizes[waiting[k]])
            out[waiting[k]] = base64.b64encode(head + counts[cells].tobytes() + sums[cells].astype("<u8").tobytes()).decode()
        waiting = waiting[stuck]
        bits[waiting] += 1
    return out


def read_fingerprints(fingerprints: list[str]) -> tuple[np.ndarray, Tables]:
    """The number of digests in each fingerprint, and the tables."""
    data = [base64.b64decode(f) for f in fingerprints]
    heads = np.array([struct.unpack_from("<BI", d) for d in data], dtype=np.int64).reshape(-1, 2)
    counts = [np.frombuffer(d, np.int8, 3 << b, 5) for d, b in zip(data, heads[:, 0])]
    sums = [np.frombuffer(d, "<u8", 3 << b, 5 + (3 << b)) for d, b in zip(data, heads[:, 0])]
    return heads[:, 1], Tables(heads[:, 0], np.concatenate(counts), np.concatenate(sums).astype(np.uint64))


def differing(ones: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one document of a pair has.

    Returns the pair's number, the digest, and 1 or -1 for the side it is on.
    """
    (one_sizes, one), (other_sizes, other) = read_fingerprints(ones), read_fingerprints(others)
    difference = Tables(np.minimum(one.bits, other.bits))
    difference.merge(one, 1)
    difference.merge(other, -1)
    *found, stuck = difference.peel()
    if not len(stuck):
        return tuple(found)
    # List what the stuck pairs hold and subtract it in tables with more room.
    sides = [(side.peel(), sign) for side, sign in ((one, 1), (other, -1))]
    bits = np.maximum(difference.bits + 1, bits_for(one_sizes + other_sizes))
    done = [tuple(x[~np.isin(found[0], stuck)] for x in found)]
    while len(stuck):
        larger = Tables(bits[stuck])
        for (owners, digests, _, _), sign in sides:
            mine = np.isin(owners, stuck)
            larger.add(np.searchsorted(stuck, owners[mine]), digests[mine], np.full(mine.sum(), sign, np.int8))
        owners, digests, signs, again = larger.peel()
        fine = ~np.isin(owners, again)
        done.append((stuck[owners[fine]], digests[fine], signs[fine]))
        stuck = stuck[again]
        bits[stuck] += 1
    return tuple(map(np.concatenate, zip(*done)))


def likeness_of(ones: list[str], others: list[str]) -> np.ndarray:
    """Shared paragraphs over all paragraphs; 1 for two documents without any."""
    if not len(ones):
        return np.empty(0)
    apart = np.bincount(differing(ones, others)[0], minlength=len(ones))
    total = read_fingerprints(ones)[0] + read_fingerprints(others)[0]
    return np.where(total > 0, (total - apart) / np.maximum(1, total + apart), 1.0)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text.  A null text counts as an empty one."""
    @F.pandas_udf("string")
    def build(texts: pd.Series) -> pd.Series:
        parts = (fingerprint_texts(list(texts[i:i + AT_ONCE])) for i in range(0, len(texts), AT_ONCE))
        return pd.Series([f for part in parts for f in part], dtype=object)

    return build(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs, from 0 to 1, that two fingerprints have in common."""
    @F.pandas_udf("double")
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        parts = [likeness_of(list(ones[i:i + AT_ONCE]), list(others[i:i + AT_ONCE])) for i in range(0, len(ones), AT_ONCE)]
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    return compare(one, other)
