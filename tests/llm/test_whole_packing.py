"""Packing of whole documents, and running totals over groups that span slices."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from clinicflow.llm import packing
from clinicflow.llm.complement_packing import pack_whole, plan, whole_pieces
from clinicflow.llm.ordered_runs import with_running


def _sequences(counts, most):
    """Pieces of each sequence as (offset, length), read from a plan."""
    found = defaultdict(list)
    rows = plan(np.array(counts), most).tolist()
    for i, (length, rank, sequence, offset) in enumerate(rows):
        until = rows[i + 1][1] if i + 1 < len(rows) and rows[i + 1][0] == length else counts[length]
        for n in range(until - rank):
            found[sequence + n].append((offset, length))
    return found


def _fewest(lengths, most):
    """The least number of sequences, by trying all ways."""
    best = len(lengths)

    def put(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(r)
            put(i + 1, [*rest, r - lengths[i]])
        put(i + 1, [*rooms, most - lengths[i]])

    put(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_plan_places_every_piece_once_without_gaps(seed):
    rng, most = random.Random(seed), 12
    lengths = sorted((rng.randint(1, most) for _ in range(rng.randint(0, 9))), reverse=True)
    counts = [lengths.count(n) for n in range(most + 1)]
    sequences = _sequences(counts, most)
    assert Counter(length for pieces in sequences.values() for _, length in pieces) == Counter(lengths)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= most
    assert len(sequences) <= _fewest(lengths, most) + 1


def test_combinations_of_four_fill_sequences_exactly():
    counts = np.zeros(101, int)
    counts[[61, 20, 12, 7, 55, 30, 15, 70, 100]] = [5, 5, 5, 5, 3, 3, 3, 1, 2]
    counts[30] += 1
    assert len(_sequences(counts.tolist(), 100)) == 5 + 3 + 1 + 2


def test_documents_are_cut_only_where_longer_than_a_sequence():
    assert whole_pieces(4096) == [4096]
    assert whole_pieces(9000) == [4096, 4096, 808]
    assert whole_pieces(1) == [1]


def test_pieces_hold_the_ids_of_the_tokenizer(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = packing.read_tokenizer()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole.encode_special_tokens = True
    # Made-up texts with signs that tokenizers treat differently.
    texts = {1: "Don't STOP, ΣΑΣ été \x1cab\x1d x\0y ½² <|endoftext|>", 2: None, 3: "", 4: "word " * 9000, 5: "y" * 300}
    docs = documents([*texts.items(), (None, "no id"), (None, "no id"), (3, "")])
    rows = pack_whole(docs.withColumnsRenamed({"source": "length", "lang": "a.b"}), tokenizer).collect()
    ids = {d: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in texts.items()}
    ids[None] = np.array([*whole.encode("no id", add_special_tokens=False).ids, 1], "<u4")
    assert Counter(r["doc_id"] for r in rows) == {1: 1, 2: 1, 3: 2, 4: 3, 5: 1, None: 2}
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(part), zlib.crc32(part)) == (r["length"], r["ids_crc32"])
        assert r["start"] == 4096 * r["piece"]
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    ends = defaultdict(int)
    for sequence, offset, length in places:
        assert offset == ends[sequence]
        ends[sequence] += length
    assert max(ends.values()) <= 4096 and len(ends) == 3
    assert pack_whole(documents([]), tokenizer).count() == 0


def test_running_totals_of_a_group_that_spans_slices(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2, 2, 2, 2, 2, 3]), rng.randint(0, 50), rng.getrandbits(60)) for _ in range(3000)]
    table = spark.createDataFrame(rows, "k long, at long, v long").repartition(7)
    found = with_running(table, ["k"], ["at", "v"], ["v"]).collect()
    expected, seen = [], defaultdict(lambda: [0, 0])
    for k, at, v in sorted(rows, key=lambda r: (r[0] or 0, r[1], r[2])):
        seen[k] = [seen[k][0] + 1, seen[k][1] ^ v]
        expected.append((k, at, seen[k][1], seen[k][0]))
    assert Counter(map(tuple, found)) == Counter(expected)
