"""The task-local part of an open vocabulary, with tokens grouped into a small number of classes.

A token is a run of letters, digits and non-ASCII characters, or a run of ASCII punctuation. Its key is a hash whose
low bits depend only on its last two bytes, so that tokens with the same suffix share a class.
"""

import numpy as np

from stallwise.llm.kernels.arrays import StaticHashTable, mix64
from stallwise.llm.kernels.texts import Texts, build_byte_class_table
from stallwise.llm.kernels.window_network import PADDING_ID, NetworkConfig
from stallwise.llm.kernels.word_tree import HierarchicalSoftmaxTree

SUFFIX_BUCKETS = 32
_TOKEN_BYTE_CLASSES = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]")


def token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each token's hash key and each text's token offset."""
    starts, ends, offsets = texts.words(_TOKEN_BYTE_CLASSES)
    byte_values = texts.numbers("u1")
    suffix = (byte_values[ends - 2] * (ends - starts > 1)).astype(
        np.uint64
    ) << 8 | byte_values[ends - 1]
    return (
        texts.hashes(starts, ends) // SUFFIX_BUCKETS * SUFFIX_BUCKETS
        | mix64(suffix) & (SUFFIX_BUCKETS - 1),
        offsets,
    )


class Vocabulary:
    """A vocabulary with one entry per ``known`` frequent token and one out-of-vocabulary (OOV) entry per suffix bucket.

    For each entry, ``symbols`` holds the network's input ID and ``log_shares`` the log of its relative frequency within
    its class. The network predicts the ``classes``, then the path through the ``tree``. The most frequent tokens get a
    dedicated input ID and class. A token absent from the corpus gets a pseudocount of ``unseen_count``, and
    ``log_unseen`` is its log-probability within its entry.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        suffix_counts: np.ndarray,
        num_unseen: int,
        config: NetworkConfig,
    ):
        """Build the vocabulary from ``keys`` sorted by descending frequency.

        ``suffix_counts`` covers all tokens. Each suffix bucket reserves probability mass for ``num_unseen`` more.
        """
        self._table = StaticHashTable(keys, np.arange(len(keys), dtype=np.int32))
        self.known = len(keys)
        self.tokens = int(suffix_counts.sum())
        self.unseen_count = min(
            1.0, (1 + 0.01 * self.tokens) / (SUFFIX_BUCKETS * num_unseen)
        )

        suffixes = np.append(
            (keys % SUFFIX_BUCKETS).view(np.int64), np.arange(SUFFIX_BUCKETS)
        )
        oov_counts = (
            suffix_counts
            - np.bincount(suffixes[: self.known], counts, SUFFIX_BUCKETS)
            + num_unseen * self.unseen_count
        )
        counts = np.append(counts, oov_counts)
        token_ids = np.append(
            SUFFIX_BUCKETS + np.arange(len(keys)),
            np.full(SUFFIX_BUCKETS, np.iinfo(np.int32).max),
        )
        self.classes = np.where(token_ids < config.classes, token_ids, suffixes).astype(
            np.int32
        )
        self.symbols = (
            PADDING_ID
            + 1
            + np.where(token_ids < config.symbols - 1, token_ids, suffixes).astype(
                np.int32
            )
        )
        class_totals = np.bincount(self.classes, counts, config.classes)
        self.class_shares = class_totals / class_totals.sum()
        self.log_shares = np.log(counts / class_totals[self.classes]).astype(np.float32)
        self.log_unseen = np.append(
            np.zeros(self.known), np.log(self.unseen_count / oov_counts)
        ).astype(np.float32)
        self.tree = HierarchicalSoftmaxTree(self.classes, counts)

    def entries(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts and return each token's vocabulary index and each text's token offset."""
        keys, offsets = token_keys(texts)
        return self.entries_of(keys), offsets

    def entries_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's vocabulary index, falling back to the OOV entry of its suffix bucket."""
        indices = self._table.get(keys)
        return np.where(
            indices >= 0, indices, self.known + (keys % SUFFIX_BUCKETS).view(np.int64)
        )
