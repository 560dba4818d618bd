"""Pack tokenised documents into training sequences of a fixed capacity.

Which documents share a sequence depends only on their lengths, and there are
at most ``capacity`` different lengths.  So one histogram of lengths, however
large the corpus, is enough to plan every sequence: the planner works on
counts and repeats a good filling as often as the counts allow.  The documents
are then numbered within their length and each looks up its place.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.numbering import number_within

# How byte-level BPE vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES_SCHEMA = "doc_id string, piece int, start long, tokens binary"


def byte_bpe_encoder(tokenizer_json: str):
    """A tiktoken encoding with the ids of a byte-level BPE ``tokenizer.json``.

    Token ids of such a vocabulary follow the order of its merges, which is
    all tiktoken needs; it gives the same ids several times faster.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Vocabularies write bytes as printable characters: printable Latin-1
    # bytes stand for themselves, the others follow from code point 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def text_encoder(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Ids of any text; the few that the fast encoder refuses, such as a million
    blanks in a row, take the slower one of the vocabulary's own format."""
    from tokenizers import Tokenizer

    fast, plain = byte_bpe_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return plain.encode(text, add_special_tokens=False).ids

    return encode


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise every whole text and cut those longer than ``capacity``.

    ``docs`` needs ``doc_id``, a whole number or null, and ``text``; other
    columns are ignored.  A null text counts as empty, and every document ends with ``end_id``.  Returns one
    row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    tokens before it) and ``tokens`` (little-endian unsigned 32-bit ids).  All
    pieces of a cut document but the first are exactly ``capacity`` long.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, start, ids[start:end].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "tokens"])

    # As text, since pandas would turn ids beside a null into floats.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, PIECES_SCHEMA)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("long"))


def fill_sequence(left: dict[int, int], lengths: list[int], capacity: int) -> Counter:
    """One sequence by best-two-fit: how many documents of each length.

    The longest documents that fit go in first.  Then the smallest of them
    makes room for two unpacked documents if these leave a smaller gap.
    """
    filling: Counter = Counter()
    gap = capacity
    for length in lengths:  # longest first
        if length <= gap and left[length]:
            filling[length] = min(left[length], gap // length)
            gap -= filling[length] * length
    if gap == 0 or filling.total() < 2:
        return filling
    smallest = min(filling)
    room, best = gap + smallest, (smallest, None)
    spare = [n for n in lengths if n < room and left[n] > filling[n]]
    partner = len(spare)
    for i, large in enumerate(spare):
        while partner > i and large + spare[partner - 1] <= room:
            partner -= 1
        first = max(partner, i)  # the longest partner that fits, if two are left where it is ``large``
        for k in range(first, min(first + 2, len(spare))):
            if large + spare[k] > best[0] and (k != i or left[large] - filling[large] >= 2):
                best = (large + spare[k], (large, spare[k]))
    if best[1]:
        filling[smallest] -= 1
        filling.update(best[1])
    return +filling


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, Counter]]:
    """Fillings and how often each is repeated, using up all ``counts``.

    A filling is repeated until one of its lengths runs short, so the plan has
    a few entries per length at most, whatever the number of documents.
    """
    left = dict(counts)
    lengths = sorted(left, reverse=True)
    plan = []
    while lengths:
        filling = fill_sequence(left, lengths, capacity)
        times = min(left[n] // uses for n, uses in filling.items())
        for n, uses in filling.items():
            left[n] -= times * uses
        plan.append((times, filling))
        lengths = [n for n in lengths if left[n]]
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length`` between 1 and ``capacity``; all its
    columns are kept.  Sequences are filled without gaps from offset 0.  An
    empty table gives an empty result; repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    numbered = number_within(pieces, "length", "_rank")
    # At most one row per possible length comes to the driver.
    counts = {r["length"]: r["count"] for r in numbered.groupBy("length").count().collect()}
    taken: Counter = Counter()
    slots, sequence = [], 0
    for times, filling in plan_sequences(counts, capacity):
        offset = 0
        for length, uses in filling.items():
            slots.append((length, taken[length], taken[length] + times * uses, uses, sequence, offset))
            taken[length] += times * uses
            offset += uses * length
        sequence += times
    places = spark.createDataFrame(
        slots, "_length long, _from long, _until long, _uses long, _sequence long, _offset long")
    turn = F.col("_rank") - F.col("_from")
    # Broadcast: the plan's size is bounded by the capacity, not by the corpus.
    return (numbered.join(F.broadcast(places), (F.col("length") == F.col("_length"))
                          & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_until")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(turn / F.col("_uses")))
            .withColumn("offset", F.col("_offset") + turn % F.col("_uses") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
