"""Greedy WordPiece token counting in linear time (based on Song et al., EMNLP 2021).

Longest-match-first tokenization normally backtracks after every piece. Here each trie node stores
a failure link and the number of tokens emitted when a match fails there, so every byte is read
once and tokens are never materialized. Counting requires no shuffle.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from wardcast.llm.arrays import segment_sums, split_text_batches
from wardcast.llm.documents import map_texts, select_texts
from wardcast.llm.words import TokenizedTexts

# The automaton is shipped to every task, so cap its size. Typical vocabularies use a tenth of this.
MAX_NODES = 2_000_000

_WORD_ROOT, _REST_ROOT, _DEAD_END = 0, 1, -1
_WORD_CACHE_SIZE = 1 << 18
_SLICE_BYTES = 1 << 22


class PieceAutomaton:
    """A byte trie of a vocabulary, with a failure link and a popped-token count at every node.

    ``initial_pieces`` can start a word and ``continuation_pieces`` can continue one.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_REST_ROOT, piece) for piece in continuation_pieces
        }
        if len(self._edges) > MAX_NODES:
            raise ValueError(f"The vocabulary needs more than {MAX_NODES} trie nodes.")
        self._links = [_DEAD_END] * len(self._edges)
        self._pops = [0] * len(self._edges)
        self._link_failures(terminal_nodes)

    def length(self, word: bytes) -> int:
        """Return the word's token count under greedy matching, or 0 if matching fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, count = _WORD_ROOT, 0
        for byte in word:
            while byte not in edges[node]:
                count += pops[node]
                node = links[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][byte]
        while node > _REST_ROOT:
            count += pops[node]
            node = links[node]
        return count if node == _REST_ROOT else 0

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            if byte not in self._edges[node]:
                self._edges[node][byte] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][byte]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        """Build failure links breadth-first, since a link always points to a shallower node."""
        edges = self._edges
        links = self._links
        pops = self._pops
        queue = deque([_WORD_ROOT, _REST_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, child in edges[parent].items():
                queue.append(child)
                if child in terminal_nodes:
                    links[child], pops[child] = _REST_ROOT, 1
                    continue
                node, n_popped = links[parent], pops[parent]
                while node != _DEAD_END and byte not in edges[node]:
                    node, n_popped = links[node], n_popped + pops[node]
                if node != _DEAD_END:
                    links[child], pops[child] = edges[node][byte], n_popped


def build_wordpiece_automaton(
    pieces: Iterable[str], prefix: str = "##"
) -> PieceAutomaton:
    """Build an automaton from a vocabulary whose continuation pieces start with ``prefix``."""
    pieces = list(pieces)
    return PieceAutomaton(
        (piece for piece in pieces if not piece.startswith(prefix)),
        (piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)),
    )


def load_automaton(path: str) -> PieceAutomaton:
    """Load an automaton from a SentencePiece ``.model`` or a text file with one piece per line.

    The file is read on the driver. In a SentencePiece vocabulary, a word can start with any piece
    that has the word-boundary marker, or with any single-character piece.
    """
    if not path.endswith(".model"):
        return build_wordpiece_automaton(Path(path).read_text("utf-8").split("\n"))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(index)
        for index in range(model.get_piece_size())
        if not (
            model.is_control(index) or model.is_unknown(index) or model.is_byte(index)
        )
    ]
    return PieceAutomaton(
        (
            piece.removeprefix("▁")
            for piece in pieces
            if piece[0] == "▁" or len(piece) == 1
        ),
        (piece for piece in pieces if piece[0] != "▁"),
    )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null or empty text has no tokens, and duplicate rows are preserved.
    """

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_length = functools.lru_cache(_WORD_CACHE_SIZE)(automaton.length)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            words = TokenizedTexts.of(batch["text"], lower=False)
            encoded = words.spellings().dictionary_encode()
            dict_lengths = np.fromiter(
                map(get_length, encoded.dictionary.to_pylist()), np.int64
            )
            lengths = dict_lengths[encoded.indices.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "n_tokens": segment_sums(np.maximum(lengths, 1), words.bounds),
                    "n_unknown": segment_sums(lengths == 0, words.bounds),
                }
            )

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_texts(select_texts(docs), count_batch_tokens, schema)
