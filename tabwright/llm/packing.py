"""Packing token sequences by minimum bin slack.

Documents are cut into windows of the sequence length; what remains of
each is packed. The plan depends only on how many remainders there are of
each length, at most ``width`` numbers. Every sequence starts with the
longest remainder left; a subset-sum over bitsets finds the multiset of
other lengths that fills it closest to its end, and walking the bitsets
back gives their counts. The same filling is used as often as the counts
allow, so the plan stays short for any number of documents. Tasks then look
up the place of each remainder by its length and its number among those of
that length.

Defined cases: a null text counts as empty and has the end token only;
repeated rows are packed once each; an empty table gives an empty table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.words import in_blocks
from tabwright.storage import store

END_ID = 1
# Words and signs whose ids a worker remembers for each vocabulary, at most.
_MEMORY = 550_000
_ids: dict[str, dict[str, bytes]] = {}
# Bytes of text that are worked on at once.
_AT_ONCE = 1 << 22
_INSIDE = ~np.isin(np.arange(256), list(b" \n"))


def fill_plan(counts: dict[int, int], width: int) -> pd.DataFrame:
    """Where the remainders of each length go.

    One row per length and filling: remainders ``first`` to ``last - 1`` of
    that length go ``per`` to a sequence, from sequence ``sequence`` on,
    the first at ``offset``.
    """
    left, used = {n: c for n, c in counts.items() if c}, dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        chosen = closest_fill({n: c - (n == longest) for n, c in left.items()}, width - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in sorted(chosen.items(), reverse=True):
            rows.append((n, used[n], used[n] + times * k, k, sequence, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
            if not left[n]:
                del left[n]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "per", "sequence", "offset"], dtype="int64")


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with counts, whose sum comes closest to ``room`` from below."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for n in sorted((n for n in counts if n <= room), reverse=True):
        k, part = min(counts[n], room // n), 1
        while k > 0 and not reach >> room:
            part = min(part, k)
            wider = (reach | reach << n * part) & mask
            if wider != reach:
                steps.append((n, part, reach))
                reach = wider
            k, part = k - part, part * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for n, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[n] = chosen.get(n, 0) + part
            total -= n * part
    return chosen


def _remember(tokenizer, known: dict[str, bytes], words: list[str]) -> None:
    """Encode new words together, which costs less than a call for each; their ids are told apart by where they begin."""
    for start in range(0, len(words), 10_000):
        some = words[start : start + 10_000]
        found = tokenizer.encode(" ".join(some), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.cumsum([len(w) + 1 for w in some])
        cuts = (4 * np.searchsorted([begin for begin, _ in found.offsets], ends)).tolist()
        known.update((w, ids[a:b]) for w, a, b in zip(some, [0, *cuts], cuts))


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All parts between spaces, each cut where an ASCII sign follows the letters it begins with, and their number up to the end of each text."""
    texts = pc.fill_null(texts, "")
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0]
    data = np.frombuffer(whole.as_buffer(), np.uint8)
    within = _INSIDE[data]
    begins = within & ~np.append(False, within)[:-1]
    character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
    others = np.flatnonzero(~_letters()[np.frombuffer(whole.as_py().encode("utf-32-le"), "<u4")][character])
    after = np.searchsorted(others, np.flatnonzero(begins))
    after = others[after[after < len(others)]]
    begins[after[data[after] < 0x80]] = True
    begins &= within
    edges = np.append(np.flatnonzero(begins[within]), np.count_nonzero(within)).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data[within]))
    return parts, np.searchsorted(np.flatnonzero(begins), np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64))


def _token_bytes(tokenizer, known: dict[str, bytes], texts: pa.Array) -> list[bytes]:
    """Each text's ids as little-endian 32-bit numbers.

    The tokenizer never joins across white space, nor a letter to an ASCII
    sign after it, so its answer for each part between them is remembered.
    """
    parts, ends = _parts(texts)
    parts = parts.dictionary_encode()
    words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
    new = [w for w in words if w not in known]
    if len(known) + len(new) > _MEMORY:
        again = {w: known[w] for w in words if w in known}
        known.clear()
        known.update(again)
    _remember(tokenizer, known, new)
    ids = pa.array([known[w] for w in words], pa.large_binary()).take(parts.indices)
    return pc.binary_join(pa.LargeListArray.from_arrays(np.append(0, ends), ids), pa.scalar(b"", pa.large_binary())).to_pylist()


def token_pieces(
    docs: DataFrame, tokenizer_file: str, width: int = 2048, text: str = "text", key: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Each document's tokens, cut at every ``width``: (key, start, length, ids_crc32, doc_tokens[, ids]).

    ``tokenizer_file`` describes a tokenizer that drops white space and parts words from signs.
    """
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        end, known = np.array([END_ID], "<u4").tobytes(), _ids.setdefault(tokenizer_file, {})
        for b in in_blocks(batches, "text", _AT_ONCE):
            rows = []
            for i, ids in enumerate(_token_bytes(tokenizer, known, b["text"])):
                ids += end
                for at in range(0, len(ids), 4 * width):
                    piece = ids[at : at + 4 * width]
                    rows.append((i, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            row, *numbers, pieces = zip(*rows)
            columns = [b["key"].take(pa.array(row)), *(pa.array(n, pa.int64()) for n in numbers), *[pa.array(pieces, pa.binary())] * with_ids]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["key", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(cut, schema).withColumnRenamed("key", key)


def pack(pieces: DataFrame, width: int = 2048, key: str = "doc_id", group_rows: int = 200_000) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in groups by a hash of their id, so
    a length that very many share is spread over tasks.
    """
    group = F.pmod(F.xxhash64(key, "start"), F.lit(pieces.count() // group_rows + 1))
    pieces = pieces.withColumn("pack_group", group)
    sizes = pieces.groupBy("length", "pack_group").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("length").orderBy("pack_group")
    sizes = store(sizes.withColumn("before", F.sum("n").over(running) - F.col("n")), "length_groups")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = fill_plan(counts, width).sort_values(["length", "first"])
    lengths, firsts = plan["length"].to_numpy(), plan["first"].to_numpy()
    spans = {n: (np.searchsorted(lengths, n), np.searchsorted(lengths, n, side="right")) for n in counts}
    per, sequences, offsets = (plan[c].to_numpy() for c in ("per", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, i = length.to_numpy(), number.to_numpy()
        row = np.zeros(len(n), np.int64)
        for one in np.unique(n):
            low, high = spans[one]
            row[n == one] = low + np.searchsorted(firsts[low:high], i[n == one], side="right") - 1
        turn = i - firsts[row]
        return pd.DataFrame({"sequence_id": sequences[row] + turn // per[row], "offset": offsets[row] + turn % per[row] * n})

    in_group = F.row_number().over(Window.partitionBy("length", "pack_group").orderBy(key, "start")) - 1
    numbered = pieces.withColumn("pack_number", in_group).join(sizes.drop("n"), ["length", "pack_group"])
    placed = numbered.withColumn("pack_place", place("length", F.col("pack_number") + F.col("before")))
    names = [c for c in pieces.columns if c != "pack_group"]
    return placed.select(*names, "pack_place.sequence_id", "pack_place.offset")
