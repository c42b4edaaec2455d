"""Token ids through the word memory equal those of whole texts, also while words are forgotten."""

import os

import numpy as np
import pytest

from equilens.llm import encoding


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_ids_while_words_are_forgotten(monkeypatch, name):
    monkeypatch.setattr(encoding, "WORDS_KEPT", 50)
    encoder = encoding.WordEncoder(encoding.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")))
    rng = np.random.default_rng(2)
    odd = ["", None, " ", "a  b", "x\n y", "é é ́a İ ß <|endoftext|> z", "日本 語 \U0001f600 a\x00b \x00", "'s it's I'll 12a3 a​b 　 q", "tail "]
    words = ["it's", "is", "größer", "12,5", "end.\nNew", "́x", *(f"w{i}" for i in range(80))]
    for _ in range(30):
        texts = [" ".join(rng.choice(words[: rng.integers(5, len(words))], 12)) for _ in range(5)] + [odd[rng.integers(len(odd))]]
        ids, counts = encoder.encode(texts)
        want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert counts.tolist() == [len(w) for w in want]
        assert ids.tolist() == [i for w in want for i in w]
