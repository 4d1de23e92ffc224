"""Piece encoding, token counts and packing, against the tokenizer libraries and brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from velocast.llm import packing, pieces, token_counts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SIGNS = "ab theé▁ \n\t  ñ中文😀\x00.!'<0x0A></s>ΣİＡ\u3000\u0301,;:*#|$"  # made up to be awkward


def odd_texts(n: int) -> list[str]:
    rng = random.Random(5)
    made = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return made + ["", " ", "     x     ", "<s> </s>", "▁▁a", "a" * 5000, " " * 700, "x<|endoftext|>y's", "The cat, the hat."]


@pytest.fixture(scope="module")
def odd_table(spark):
    """Null and repeated texts, and columns named like those that operators add."""
    texts = odd_texts(200) + [None, None, "again", "again"]
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, length int")


def test_pieces_equal_the_library(spark, odd_table):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = pieces.encode_decode(odd_table, PIECES).collect()
    texts = {r.doc_id: r.text or "" for r in odd_table.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        expected = library.encode(texts[r.doc_id])
        assert r.ids == expected
        assert r.decoded == library.decode(expected)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_any_text_is_encoded_like_the_library(text):
    text = text.encode("utf-8", "ignore").decode()
    with open(PIECES, "rb") as f:
        v = pieces.vocabulary(f.read())
    ids, back = v.encode(text)
    assert list(ids) == v.library.encode(text) and back == v.library.decode(list(ids))


def fewest_by_brute_force(word: str, scores: dict[str, float], unknown: float) -> int:
    best = {0: (0.0, 0)}
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode()))]
        options += [(best[b][0] + scores[word[b:end]], best[b][1] + 1) for b in range(end) if word[b:end] in scores]
        best[end] = max(options, key=lambda o: o[0])
    return best[len(word)][1]


def test_token_counts_equal_the_best_segmentation(spark, odd_table):
    scores = token_counts.zipf_scores(PIECES)
    unknown = min(scores.values()) - 10
    got = {r.doc_id: r for r in token_counts.count_tokens(odd_table, scores).collect()}
    for r in odd_table.where("length(text) < 100 or text is null").collect():
        words = token_counts.PRE_TOKEN.findall(r.text or "")
        assert "".join(words) == (r.text or "")
        assert got[r.doc_id].n_pretokens == len(words)
        assert got[r.doc_id].n_tokens == sum(fewest_by_brute_force(w, scores, unknown) for w in words)


def test_token_counts_of_a_small_model(spark):
    scores = {"a": -3.0, "b": -3.0, "ab": -1.0, "abab": -2.5}
    t = token_counts.PrefixTrie(scores)
    assert [t.insert(w) for w in ("ab", "abab", "aba", "abc", "")] == [1, 2, 2, 2, 0]


def best_fit_bins(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - n)
        else:
            rooms.append(capacity - n)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_uses_as_many_bins_as_best_fit_decreasing(lengths):
    plan = packing.best_fit_plan(Counter(lengths), 30)
    used: dict[int, list[tuple[int, int]]] = {}
    for n, count in Counter(lengths).items():
        moves = plan[plan[:, 0] == n]
        for rank in range(count):
            _, start, first, each, offset = moves[np.searchsorted(moves[:, 1], rank, side="right") - 1]
            used.setdefault(first + (rank - start) // each, []).append((offset + (rank - start) % each * n, n))
    for places in used.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at <= 30
    assert len(used) == best_fit_bins(lengths, 30)


def test_packed_texts_read_back(spark, odd_table):
    tokenizer = tokenizers.Tokenizer.from_file(WORDS)
    cut = packing.token_pieces(odd_table, WORDS, 64)
    packed = packing.pack(cut, 64)
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.sequences(packed).collect()}
    back: dict[int, dict[int, list[int]]] = {}
    for r in packed.drop("ids").collect():
        ids = whole[r.sequence_id][r.offset:r.offset + r.length]
        assert len(ids) == r.length
        back.setdefault(r.doc_id, {})[r.start] = ids
    assert max(map(len, whole.values())) <= 64
    for r in odd_table.collect():
        ids = [i for _, part in sorted(back[r.doc_id].items()) for i in part]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]


def test_packing_of_one_common_length_and_of_nothing(spark):
    same = spark.range(5000).selectExpr("id", "7 as length", "'x' as offset").repartition(6)
    placed = packing.pack(same, 20)
    assert placed.count() == 5000
    assert placed.select("sequence_id", "offset").distinct().count() == 5000
    assert placed.select("sequence_id").distinct().count() == 2500
    assert packing.pack(same.limit(0), 20).count() == 0
    with pytest.raises(Exception, match="not within"):
        packing.pack(same.selectExpr("id", "21 as length"), 20).collect()


def test_empty_tables(spark, odd_table):
    none = odd_table.limit(0)
    assert pieces.encode_decode(none, PIECES).count() == 0
    assert token_counts.count_tokens(none, {"a": -1.0}).count() == 0
    assert packing.pack_texts(none, WORDS).count() == 0


def test_words_of_any_letters_equal_the_library():
    """Capitals, accents, marks, ligatures and signs, alone and inside words."""
    library = tokenizers.Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        mine = packing.WordTokenizer(f.read())
    rng = random.Random(2)
    signs = "abZÉéßẞİıſǅŁÿŸŉª·ΣσςЖж漢字 é\u0307 1½²,.!-_$%&*#\t\n\x0b\u0085\u200b\xad"
    texts = ["".join(rng.choices(signs, k=rng.randrange(1, 30))) for _ in range(5000)] + [f"{chr(c)}a{chr(c)} b{chr(c)}" for c in range(1, 0x600)]
    assert all(np.frombuffer(mine.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)
