"""Packed windows must give back every document's ids."""

from __future__ import annotations

import os

import numpy as np
import pytest

from dealerlens.llm import packing


def whole(pieces, window):
    """Checks places and returns the ids by document."""
    sequences, docs = {}, {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        docs.setdefault(p.doc_id, []).append((p.start, bytes(p.ids), p.doc_tokens))
    padding = 0
    for own in sequences.values():
        size = 0
        for offset, length in sorted(own):
            assert offset == size
            size += length
        assert size <= window
        padding += window - size if size & (size - 1) else 0
    return {k: b"".join(ids for _, ids, _ in sorted(v)) for k, v in docs.items()}, padding


def test_pieces_hold_every_id_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR holds no word_bpe_49k.json")
    texts = [None, "", "Hello, WORLD! It's 42km.", "naïve Éclair é ΑΣ İx", "a b\x1cc",
             "<|endoftext|> x<|startoftext|>", "long text, " * 3000, "\U0001f600 ok"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string")
    got, padding = whole(packing.pack(docs, path, window=256).collect(), 256)
    encode = Tokenizer.from_file(path).encode
    for i, text in enumerate(texts):
        ids = encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i], "<u4").tolist() == [*ids, 1]
    assert padding == 0
    assert packing.pack(docs.limit(0), path).count() == 0


def test_sum_of_squares_picks_the_best_level():
    rng = np.random.default_rng(1)
    packer = packing.Packer(window=64)
    for size in rng.integers(1, 64, 500):
        squares = {}
        for level in range(64 - size + 1):
            if level == 0 or packer.count[level]:
                after = packer.count[:64].copy()
                if level:
                    after[level] -= 1
                if level + size < 64:
                    after[level + size] += 1
                squares[level] = int((after[1:] ** 2).sum())
        assert squares[packer.level_for(size)] == min(squares.values())
        list(packer.add(None, bytes(4 * size)))
