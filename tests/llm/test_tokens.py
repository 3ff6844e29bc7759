"""Encoding, packing and chat formatting, against the tokenizer libraries and by round trips."""

import os
import random
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinicflow.llm import byte_bpe, chat_format, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "th", "ing", " ", "  ", "\n", "é", "日本", "😀", "12", "--", "'s", "\x1c", "́", "aaaa", "İ", "Σ", ".,", "<|endoftext|>"]


def _ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE), "rb") as file:
        return file.read()


def test_encoding_equals_the_library_and_decodes_back(documents, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_PAIRS", 50)
    monkeypatch.setattr(byte_bpe, "LOOKAHEAD", 7)
    ranks = _ranks()
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    coder, rng = byte_bpe.ByteBpe(ranks), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        ids = coder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(coder.decode_blocks([i] for i in ids)) == text
    docs = documents([(1, None), (2, ""), (3, "x" * 100_000)]).withColumn("decoded", F.lit(1))
    got = {r.doc_id: (r.token_ids, r.decoded) for r in byte_bpe.encode_texts(docs, ranks).collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: (library.encode_ordinary("x" * 100_000), "x" * 100_000)}


def test_packing_places_every_token_once(documents):
    rng = random.Random(3)
    texts = ["".join(rng.choices([*PARTS, "Word ", "other, "], k=rng.randint(0, 4000))) for _ in range(60)]
    docs = [*enumerate(texts), (99, None)]
    tokenizer = packing.read_tokenizer()
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    rows = packing.pack_documents(documents(docs), tokenizer, group_docs=20).collect()
    for doc_id, text in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for piece in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= packing.SEQUENCE_TOKENS


def test_first_fit_takes_the_first_sequence_with_room():
    assert packing.first_fit([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])
    assert packing.first_fit([], 10) == ([], [])


def test_each_reply_is_one_example_and_reads_back(spark):
    control = "<|im_end|> <\\| <\\\\|x <|im_start|>assistant\nok"
    rows = [  # made-up chat turns that quote control strings
        (1, 0, "system", control), (1, 1, "user", None), (1, 2, "assistant", control), (1, 3, "user", "b"),
        (1, 4, "assistant", ""), (1, 5, "user", "c"), (2, 0, None, "only"), (2, 0, None, "only"),
    ]
    examples = chat_format.expand_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = sorted(examples.collect(), key=lambda r: (r.conv_id, r.example))
    assert [(r.conv_id, r.loss_start is None) for r in found] == [(1, False), (1, False), (1, True), (2, True)]
    assert found[1].text.startswith(found[0].text)
    got = {r.conv_id: r for r in chat_format.summarise(examples).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns, got[2].loss_chars) == (6, len(control), 2, 0)
    turns = examples.filter("conv_id = 1").orderBy(F.desc("example")).limit(1).select(chat_format.read_turns(F.col("text")).alias("t"))
    assert [tuple(t) for t in turns.first().t] == [(r[2], r[3] or "") for r in rows[:6]]


def test_languages_share_no_sequence(spark, documents):
    docs = documents([(i, "word " * (50 + i), ["en", "de", None][i % 3]) for i in range(90)])
    rows = packing.pack_documents(docs, packing.read_tokenizer(), group_docs=40, label=F.col("lang")).collect()
    assert len(rows) == 90
    by_sequence = {}
    for row in rows:
        assert by_sequence.setdefault(row.sequence_id, row.label) == row.label == ["en", "de", None][row.doc_id % 3]
