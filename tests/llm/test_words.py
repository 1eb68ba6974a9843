"""Byte-pair encoding against the tokenizers library, and spelling variants against a search over all words."""

import os
import random
from collections import defaultdict

import pytest

from barsmith.llm import bpe, spelling

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ALPHABETS = ["ab", "etaoin shrdlu", "éèa b", ".,!-= \n\t\r\x1c\x85 x1", "中文字a1 ", "\U0001f600՘Ⱟ a1⃁"]


@pytest.fixture(scope="module")
def library():
    if not os.path.isfile(TOKENIZER):
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    from tokenizers import Tokenizer
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture
def odd_texts():
    """Made-up texts: repeated letters, odd spaces, rare characters, long words and a special token's string."""
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for letters in ALPHABETS for _ in range(150)]
    texts += ["".join(draw.choices(letters, k=2500)) for letters in ("ab", "abcdefgh", "a")]
    return [None, "", " ", "a", "<|endoftext|>", "a <|endoftext|>b  <|endoftext|>", "it's  they'll\n\n x", *texts]


def test_ids_and_texts_equal_those_of_the_library(spark, library, odd_texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(odd_texts)], "doc_id long, text string, ids string")
    found = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in odd_texts]
    assert {r.doc_id: r.ids for r in found} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in found} == {k: library.decode(ids, skip_special_tokens=False) for k, ids in enumerate(want)}
    assert bpe.decode(bpe.encode(docs.limit(0), TOKENIZER), TOKENIZER).count() == 0


def test_long_texts_are_cut_between_words(library, odd_texts, monkeypatch):
    monkeypatch.setattr(bpe, "GROUP_CHARS", 40)
    text = " ".join(t or "" for t in odd_texts)
    ids = b"".join(k.to_bytes(4, "little") for k in library.encode(text, add_special_tokens=False).ids)
    assert bpe.Vocabulary(TOKENIZER).encode([text]) == [ids]


def test_ids_that_spell_no_text(spark, library):
    ids = [[], None, [222, 64], [-1, 64, 99999999], [50256]]  # half a character, and ids that do not exist
    found = bpe.decode(spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>"), TOKENIZER)
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["", "", library.decode([222, 64]), "a", "<|endoftext|>"]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if one_edit(a, b)]
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("group_words", [0, 4, 1000])
def test_variants_equal_a_search_over_all_pairs(spark, group_words):
    draw = random.Random(7)
    counts = {"".join(draw.choices("abé", k=draw.randint(6, 9))): draw.choice([5, 5, 6, 25, 30, 150, 900]) for _ in range(500)}
    rows = [*counts.items(), ("short", 900), ("seldom", 4), ("aaaaaaaaaaaaaaaaaaaaaaaa", None), (None, 7)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n long"), group_words=group_words)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_variants(counts), key=repr)


def test_word_counts_of_odd_texts(spark):
    texts = [None, "", "Été ÉTÉ été", "don't STOP stop", "x" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {
        "Été": 1, "ÉtÉ": 1, "été": 1, "don": 1, "t": 1, "stop": 2, "x" * 100_000: 1}
    assert spelling.variants(spelling.word_counts(docs.limit(0))).count() == 0
