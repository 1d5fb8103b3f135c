"""Count the tokens of whole texts with a linear-time longest-match automaton."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatchCounter:
    """Number of tokens that greedy longest match takes for a word, without cutting the word.

    The tokens form a trie. If a node has no child for the next byte, its failure link leads to the
    node of what is left once the longest tokens are popped off its string, and ``popped`` says how
    many those are. So every byte is read once, however long the tokens that nearly fit.
    """

    def __init__(self, tokens: Iterable[bytes]):
        self.child: dict[int, int] = {}  # node * 256 + byte -> node
        complete, parent = [False], [(0, 0)]
        for token in tokens:
            node = 0
            for byte in token:
                edge = node * 256 + byte
                if edge not in self.child:
                    self.child[edge] = len(complete)
                    complete.append(False)
                    parent.append((node, byte))
                node = self.child[edge]
            complete[node] = bool(token)
        if missing := [b for b in range(256) if b not in self.child or not complete[self.child[b]]]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing[:5]}, so some texts have no tokens")
        children: list[list[int]] = [[] for _ in complete]
        for node in range(1, len(complete)):
            children[parent[node][0]].append(node)
        self.fail, self.popped = [0] * len(complete), [0] * len(complete)
        queue = deque(children[0])
        while queue:
            node = queue.popleft()
            queue.extend(children[node])
            above, byte = parent[node]
            if complete[node]:
                self.popped[node] = 1
                continue
            count, at = self.popped[above], self.fail[above]
            while (edge := at * 256 + byte) not in self.child:
                count, at = count + self.popped[at], self.fail[at]
            self.fail[node], self.popped[node] = self.child[edge], count
        self.known: dict[bytes, int] = {}

    def count(self, word: bytes) -> int:
        """Tokens of one word, which gets a leading blank as its start mark."""
        child, fail, popped = self.child, self.fail, self.popped
        total, node = 0, child[32]
        for byte in word:
            while (edge := node * 256 + byte) not in child:
                total += popped[node]
                node = fail[node]
            node = child[edge]
        while node:
            total += popped[node]
            node = fail[node]
        return total

    def __call__(self, text: str | None) -> int:
        known, total = self.known, 0
        for word in (text or "").encode("utf-8", "surrogatepass").split():
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = known[word] = self.count(word)
            total += n
        return total


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: the tokens of the whole text under greedy longest match.

    ``vocabulary`` is the path of a rank file that the session's driver can read. Words are runs of
    anything but ASCII white space, which itself costs nothing. A null or empty text has 0 tokens. A
    column of that name is replaced.
    """
    counter = docs.sparkSession.sparkContext.broadcast(LongestMatchCounter(read_vocabulary(vocabulary)))

    @F.pandas_udf("bigint")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([counter.value(x) for x in batch], dtype="int64")

    return docs.withColumn("n_tokens", tokens(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(docs, path).select("doc_id", "n_tokens")
