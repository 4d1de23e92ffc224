"""Token counts under a unigram model, for sizing a corpus before it is tokenised.

Distinct pre-tokens go into a trie. Each node holds the best log-probability
of any segmentation of its prefix and that segmentation's number of tokens, so
prefixes that many words share are scored once; a word's count is read at its
last node.
"""

from __future__ import annotations

import functools
import math
import os
import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from velocast.llm.columns import WordCache, text_columns

SPACE = "▁"
PRE_TOKEN = re.compile(r" ?[^\W\d_]+| ?\d+| ?[^\w\s]+|\s|_+")


def zipf_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a merge-type vocabulary, by Zipf's law over its merge order.

    Such a file stores ranks, not frequencies; earlier merges are commoner.
    Single characters come last in that order, as in the file.
    """
    p = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(p.get_piece_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))]
    plain.sort(key=lambda i: (-p.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(plain) + 1)))
    return {p.id_to_piece(i).replace(SPACE, " "): -math.log(r) - total for r, i in enumerate(plain, 1)}


class PrefixTrie:
    """Best segmentations of all inserted words, shared by prefix."""

    def __init__(self, scores: dict[str, float], limit: int = 800_000):
        self.scores, self.limit = scores, limit
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10  # for a character that no piece holds
        self.counts = WordCache(lambda words: {w: self.insert(w) for w in words})
        self.reset()

    def reset(self) -> None:
        self.child: dict[tuple[int, str], int] = {}
        self.best, self.tokens = [0.0], [0]

    def insert(self, word: str) -> int:
        """Number of tokens in the word's best segmentation; of equals, the one with the longest last piece."""
        child, best, tokens, scores = self.child, self.best, self.tokens, self.scores
        path = [0]
        for end, letter in enumerate(word, 1):
            node = child.get((path[-1], letter))
            if node is None:
                node = child[path[-1], letter] = len(best)
                # An unknown character counts as its UTF-8 bytes.
                top, count = best[path[-1]] + self.unknown, tokens[path[-1]] + len(letter.encode())
                for begin in range(end - 1, max(0, end - self.longest) - 1, -1):
                    score = scores.get(word[begin:end])
                    if score is not None and (total := best[path[begin]] + score) >= top:
                        top, count = total, tokens[path[begin]] + 1
                best.append(top)
                tokens.append(count)
            path.append(node)
        return tokens[path[-1]]

    def count(self, text: str) -> tuple[int, int]:
        """Tokens and pre-tokens of a text."""
        words = PRE_TOKEN.findall(text)
        if len(self.best) > self.limit:
            self.reset()
        return sum(map(self.counts.of(words).__getitem__, words)), len(words)


@functools.lru_cache(maxsize=1)
def trie(scores: tuple[tuple[str, float], ...]) -> PrefixTrie:
    return PrefixTrie(dict(scores))


def count_tokens(df: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, ``n_tokens`` and ``n_pretokens`` (long) of its whole text.

    ``scores`` maps pieces to log-probabilities. Null and empty texts count 0;
    repeated rows stay repeated; other columns are not carried.
    """
    fixed = tuple(scores.items())
    return text_columns(df, [key], text, {"n_tokens": "bigint", "n_pretokens": "bigint"},
                        lambda: trie(fixed).count)


def document_token_counts(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Tokens and pre-tokens of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), zipf_scores(model_file))
