"""Brute-force Python reference implementations of the operators."""

import re
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find(a), find(b)))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(values: list[int], max_distance: int):
    """Return the index pairs of all values that differ in at most ``max_distance`` bits."""
    bits = np.array([value % (1 << 64) for value in values], np.uint64)
    return zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance))


def simhash_groups(texts: dict) -> list[tuple]:
    ids = list(texts)
    hashes = [simhash(text or "") for text in texts.values()]
    roots = connected_components(
        ids, ((ids[a], ids[b]) for a, b in pairs_within_hamming_distance(hashes, 4))
    )
    return [
        (doc_id, f"{value:016x}", roots[doc_id]) for doc_id, value in zip(ids, hashes)
    ]


def vector_groups(
    ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    normed = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normed @ normed.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (n, edges.sum(), roots[n], roots[n] == n) for n, edges in zip(ids, adjacency)
    ]


def repeats(texts, length: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the duplicate byte ranges and the remaining bytes of each text, in input order."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        is_duplicate = np.zeros(len(content), bool)
        for offset in range(len(content) - length + 1):
            if (window := content[offset : offset + length]) in seen:
                is_duplicate[offset : offset + length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(content, np.uint8)[~is_duplicate].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes))
    return results


def target_sizes(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    """Allocate the total size by weight, capping each source at ``max_epochs`` times its size."""
    targets, budget = {}, sum(sizes.values())
    while pending := sizes.keys() - targets.keys():
        scale = budget / sum(weights[source] for source in pending)
        capped = {s for s in pending if scale * weights[s] > max_epochs * sizes[s]}
        targets |= {
            s: min(scale * weights[s], max_epochs * sizes[s]) for s in capped or pending
        }
        budget -= sum(targets[source] for source in capped)
    return targets


def pieces(text: str | None, tokenizer, capacity: int) -> list[tuple]:
    """Tokenize, append EOS (ID 1), and return each chunk's index, offset, length and ID bytes."""
    ids = np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )
    chunks = (
        (offset, ids[offset : offset + capacity])
        for offset in range(0, len(ids), capacity)
    )
    return [
        (offset // capacity, offset, len(chunk), chunk.tobytes())
        for offset, chunk in chunks
    ]


def count_gapless_sequences(packed_chunks, capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)
