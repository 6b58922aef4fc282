"""Token ids against the plain tokenizer, on texts made up for the test."""

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from eventarc.llm import tokens


def test_ids_equal_the_plain_tokenizers(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CHUNKS", 6)  # so the cache overflows
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n a", "a \n b \t c", "a　 b", " \nfoo x", "x" * 200 + " y" + "z" * 90 + "  ",
             "a  b \x85 c", "it's 'll we 'll 12 3", "\U0001f600 你好, world", "one two three four five six seven eight one two"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.ids_of(pd.Series(texts * 2), path)]
    assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts * 2]


def test_new_words_of_many_texts_are_tokenized_together(monkeypatch):
    tokenizer = tokens.ChunkedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked, tokenize = [], tokenizer._tokenize
    monkeypatch.setattr(tokenizer, "_tokenize", lambda chunks: asked.append(len(chunks)) or tokenize(chunks))
    texts = [f"the same words and word{n}" for n in range(200)]
    assert len(list(tokenizer.encode_batch(texts))) == 200 and asked == [203]
    assert list(tokenizer.encode_batch(texts[:3])) == list(tokenizer.encode_batch(texts))[:3] and set(asked[1:]) == {0}
