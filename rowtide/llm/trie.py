"""Elias-Fano trie storage for one shard of an n-gram model (Pibiri and Venturini, 2017).

Level ``k`` holds the distinct n-gram prefixes of length ``k + 1``, sorted. Its ``words`` field
stores each node's last word id, offset by the last value of the preceding context so that the level
increases monotonically. Its ``pointers`` field stores where each context's children start. Both are
Elias-Fano sequences. Each node's discounted probability and each context's backoff weight are
quantised to one byte. The file is an Arrow record batch, read zero-copy when memory-mapped.
"""

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import lengths_to_offsets, run_start_mask
from rowtide.llm.elias_fano import EliasFano
from rowtide.llm.storage import atomic_write, open_file

ABSENT_CODE = 255
"""Code for an unseen n-gram. An unseen context gets code 0, a backoff weight of 1."""

_MIN_LOG2 = -48

CODEBOOK = np.append(2 ** (_MIN_LOG2 * np.linspace(0, 1, ABSENT_CODE) ** 2), 0)
"""Dequantised value of each code. Steps are finest near 1, where most probability mass lies."""


def quantise(values: np.ndarray) -> np.ndarray:
    scaled = np.sqrt((np.log2(values) / _MIN_LOG2).clip(0, 1)) * (ABSENT_CODE - 1)
    return np.rint(scaled).astype(np.uint8)


def write_trie(
    path: str,
    ngrams: np.ndarray,
    counts: np.ndarray,
    discount: float,
    split_indices: list[np.ndarray],
    split_counts: np.ndarray,
) -> np.ndarray:
    """Write distinct, sorted n-grams, one per column of ``ngrams``, with absolute discounting.

    Some contexts are split across shards. For each context length, ``split_indices`` holds the
    index of each n-gram's context in ``split_counts``, or -1 if it is not split. Returns the
    number of unsplit children of each split context.
    """
    split_indices = [*split_indices, np.full(len(counts), -1)]
    local_child_counts = np.zeros(len(split_counts), np.int64)
    fields = {}
    is_node_start = np.zeros(len(counts), bool)
    context_starts = np.zeros(min(len(counts), 1), int)
    context_counts = None
    for level, word_ids in enumerate(ngrams):
        is_node_start |= run_start_mask(word_ids)
        starts = np.flatnonzero(is_node_start)
        node_ids = word_ids[starts].astype(np.int64)
        node_counts = np.add.reduceat(counts, starts)
        pointers = np.append(np.searchsorted(starts, context_starts), len(starts))
        num_children = np.diff(pointers)
        bases = lengths_to_offsets(node_ids[pointers[1:] - 1] + 1)[:-1]
        fields[f"words{level}"] = EliasFano.encode(
            np.repeat(bases, num_children) + node_ids
        )
        is_split = split_indices[level][starts] >= 0
        node_counts[is_split] = split_counts[split_indices[level][starts[is_split]]]
        if level:
            probabilities = (node_counts - discount) / np.repeat(
                context_counts, num_children
            )
            fields[f"pointers{level}"] = EliasFano.encode(pointers)
            fields[f"probabilities{level}"] = quantise(probabilities)
            fields[f"backoffs{level}"] = quantise(
                discount * num_children / context_counts
            )
            parents = split_indices[level - 1][starts[~is_split]]
            local_child_counts += np.bincount(
                parents[parents >= 0], minlength=len(split_counts)
            )
        context_starts = starts
        context_counts = node_counts

    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(data)], data)
            for name, data in fields.items()
        }
    )
    with atomic_write(path) as file, pa.ipc.new_file(file, batch.schema) as writer:
        writer.write(batch)
    return local_child_counts


class Trie:
    """Reader for a :func:`write_trie` file, memory-mapped if the storage supports it."""

    def __init__(self, path: str):
        with open_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.schema.names}
        self._fields = {
            name: EliasFano(field) if name.startswith(("words", "pointers")) else field
            for name, field in arrays.items()
        }

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return two rows of quantised codes for each n-gram position after the first.

        The rows hold the context's backoff weight and the word's probability given that context.
        """
        codes = np.zeros((len(ngrams) - 1, 2, ngrams.shape[1]), np.uint8)
        codes[:, 1] = ABSENT_CODE
        ngrams = ngrams.astype(np.int64)
        first_words, run_ids = _runs(ngrams[0])
        roots, found = self._fields["words0"].successor(first_words)
        matched_indices = np.flatnonzero(found[run_ids])
        nodes = roots[run_ids[matched_indices]]
        for level in range(1, len(ngrams)):
            backoffs, probabilities = codes[level - 1]
            backoffs[matched_indices] = self._fields[f"backoffs{level}"][nodes]
            nodes, found = self._children(level, nodes, ngrams[level][matched_indices])
            matched_indices = matched_indices[found]
            nodes = nodes[found]
            probabilities[matched_indices] = self._fields[f"probabilities{level}"][
                nodes
            ]
        return codes.reshape(2 * len(codes), -1)

    def _children(
        self, level: int, contexts: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each word among its context's children, decoding each run of equal contexts once."""
        pointers = self._fields[f"pointers{level}"]
        words = self._fields[f"words{level}"]
        contexts, run_ids = _runs(contexts)
        starts = pointers[contexts]
        ends = pointers[contexts + 1]
        bases = (words[np.maximum(starts - 1, 0)] + 1) * (starts > 0)
        return words.successor(
            bases[run_ids] + word_ids, starts[run_ids], ends[run_ids]
        )


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal elements and the run index of each element."""
    is_run_start = run_start_mask(values)
    return values.compress(is_run_start), np.cumsum(is_run_start) - 1
