"""Token ids of whole texts equal the tokenizers library's, at the cost of one short call per distinct word."""

import random

import numpy as np
from tokenizers import Tokenizer

from ledgerframe.llm.tokens import LETTERS, WORD_BPE, TextEncoder, tokenizer_json


def test_ids_equal_the_library_for_any_letters():
    # Made-up texts: random letters and marks of many scripts, and strings that look like special tokens.
    pick = random.Random(7)
    signs = [chr(i) for i in (*range(32, 0x780), *range(0x1100, 0x1200), *range(0x1E00, 0x2130))]
    texts = ["".join(pick.choices(signs, k=1500)) for _ in range(20)]
    texts += [" ".join("".join(pick.choices(LETTERS, k=pick.randint(1, 9))) + pick.choice(["", ",", "?!"]) for _ in range(500)) for _ in range(20)]
    texts += ["<|endoftext|> <|ENDOFTEXT|> end.<|endoftext|>", "ΟΔΟΣ İstanbul it's I'LL don't.", "a\tb\r\nc\n\n d", "", " \n", None]
    library = Tokenizer.from_str(tokenizer_json(WORD_BPE))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    found = TextEncoder(tokenizer_json(WORD_BPE)).encode_all(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == want


def test_a_plain_word_is_merged_once_and_not_normalised_again():
    encoder = TextEncoder(tokenizer_json(WORD_BPE))
    model, merged, whole = encoder.model, [], []

    class Counted:
        def tokenize(self, word):
            merged.append(word)
            return model.tokenize(word)

    ids = encoder._ids
    encoder.model, encoder._ids = Counted(), lambda text: whole.append(text) or ids(text)
    list(encoder.encode_all(["Amber amber, AMBER. élan", "amber Élan, élan\namber"]))
    assert len(merged) == 2 and sorted(whole) == [",", "."]
