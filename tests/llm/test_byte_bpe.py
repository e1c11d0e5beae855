import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from orderstar.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALPHABET = ["'", "s", "t", "r", "e", "v", "m", "l", "d", " ", "  ", "\n", "\t", "1", "²", "é", "!", "漢", "　", "\xa0", "\x1c", "​", "🙂", "A", "\x00"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(ranks):
    lines = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in lines}, special_tokens={})


def test_ids_equal_the_library_s_on_random_texts_and_decode_back(ranks, reference):
    random.seed(1)  # texts are made up from characters at which the pattern's branches meet
    texts = ["".join(random.choices(ALPHABET, k=random.randint(0, 60))) for _ in range(5000)]
    texts += ["a" * 5000 + "!?" * 3000, " " * 300, "", "ab" * 200 + "é" * 70]
    bpe = byte_bpe.merger(ranks)
    for text, found in zip(texts, byte_bpe.pieces(texts), strict=True):
        ids = bpe.encoded(found)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bpe.decoded(ids, bpe.token_ends(ids)) == text.encode()


def test_composing_symbols_equals_applying_them_in_turn():
    after, _ = byte_bpe.transitions()
    functions, more = byte_bpe.compositions()
    for f in range(len(functions)):
        for symbol in range(len(after)):
            assert (functions[more[f, symbol]] == after[symbol][functions[f]]).all()


def test_every_row_has_its_digests(texts, tokenizer_dir, reference):
    rows = [(1, "Don't stop."), (1, "Don't stop."), (2, None), (None, ""), (3, "word " * 30000)]
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    got = [tuple(r) for r in byte_bpe.round_trip(texts(*rows), path).collect()]
    want = []
    for i, t in rows:
        ids = np.array(reference.encode_ordinary(t or ""), "<u4")
        want.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest()))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert byte_bpe.round_trip(texts(), path).count() == 0
    back = byte_bpe.decode(byte_bpe.encode(texts(*rows), path), path).collect()
    assert sorted((str(r.doc_id), bytes(r.decoded).decode()) for r in back) == sorted((str(i), t or "") for i, t in rows)
