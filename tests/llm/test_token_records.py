import os

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from orderstar.llm import token_records


def test_a_changed_byte_is_noticed():
    record = bytearray(token_records.framed(b"12345678"))
    assert token_records.unframed(bytes(record)) == b"12345678"
    for at in range(len(record)):
        changed = record.copy()
        changed[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframed(bytes(changed))


def test_files_hold_all_ids_in_order_and_can_be_read_shuffled(spark, texts, tokenizer_dir, scratch_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(5, "It's a Test,\n  isn't it? <|endoftext|>x"), (2, None), (2, None), (9, "é ΑΣ" * 50), (None, "first"), (7, "word " * 20000)]
    token_records.write_records(texts(*rows), f"{scratch_dir}/out", path)
    index = token_records.read_index(spark, f"{scratch_dir}/out").repartition(3, "offset")
    got = sorted(token_records.read_records(index, f"{scratch_dir}/out").collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in got] == [i for i, _ in want]
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert ids == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in want]
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()


def test_words_that_differ_in_case_and_marks_are_encoded_once(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        words = token_records.WordCache(f.read(), 1)
    whole, encoded = Tokenizer.from_file(path), []
    words.learn_together = lambda new, learn=words.learn_together: encoded.extend(new) or learn(new)
    texts = ["Zorbly zorbly, ZORBLY... (zorbly) it's We'll don't, a|b c| d|| <|endoftext|> x'' y'!", "zorbly?! " + "Ab" * 40 + ". " + "q" * 60, "`` _z z_ i~ \x7f\x7f i\x7f"]
    got = [token_records.packed_ids(p).tolist() for p in words.payloads(texts)]
    assert got == [[*whole.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [w for w in encoded if "zorbly" in w.lower()] == ["(zorbly)"]
    assert max(map(len, words.known)) <= token_records.CACHED_CHARS


def test_words_with_accents_go_to_the_model_directly(tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        words = token_records.WordCache(f.read(), 1)
    whole, encoded = Tokenizer.from_file(path), []
    words.learn_together = lambda new, learn=words.learn_together: encoded.extend(new) or learn(new)
    monkeypatch.setattr(token_records, "CACHED_WORDS", 3)  # emptied before nearly every text
    texts = ["Éclair, ñandú straße", "ΟΔΟΣ Москва... Éclair", "e\u0301clair İ", "ñandú éclair,"] * 2
    got = [token_records.packed_ids(p).tolist() for p in words.payloads(texts)]
    assert got == [[*whole.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert {w for w in encoded if w[0].isalpha()} == {"e\u0301clair", "İ"}


def test_a_tokenizer_that_joins_letters_and_marks_gets_whole_words():
    parts = {"a_b": 2, "a": 3, "_": 4, "|": 5, "a_": 6, "[UNK]": 0}
    tokenizer = Tokenizer(models.WordLevel(parts, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    texts = ["a_b a_ a", "a | a_| " + "a" * 60, "a_"]
    got = [token_records.packed_ids(p).tolist() for p in token_records.WordCache(tokenizer.to_str(), 1).payloads(texts)]
    assert got == [[*tokenizer.encode(t).ids, 1] for t in texts]


def test_an_empty_table_has_no_records(texts, tokenizer_dir):
    assert token_records.token_file_digests(texts(), os.path.join(tokenizer_dir, "word_bpe_49k.json")).count() == 0
