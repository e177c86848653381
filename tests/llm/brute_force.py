"""Naive single-machine reference implementations of the corpus operators."""

import re

import numpy as np
import xxhash


def smallest_reachable(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def repeated_byte_mask(texts, length):
    """Return one mask per text, in order, marking bytes covered by a previously seen ``length``-byte substring."""
    seen, masks = set(), []
    for content in ((text or "").encode() for text in texts):
        masks.append(np.zeros(len(content), bool))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                masks[-1][start : start + length] = True
            seen.add(content[start : start + length])
    return masks


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cosine_adjacency(vectors, min_cosine):
    """Return the adjacency matrix of vectors with cosine similarity >= ``min_cosine``, including self-loops."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    squared_norms = (vectors**2).sum(axis=1)
    return (
        vectors @ vectors.T / np.sqrt(np.outer(squared_norms, squared_norms))
        >= min_cosine
    )


def top_k_inner_products(vectors, query, k):
    """Return the top ``k`` (row index, inner product) pairs for row ``query``, excluding the row itself."""
    vectors = np.asarray(vectors, np.float32).astype(float)
    products = (vectors * vectors[query]).sum(axis=1)
    return [
        (row, products[row])
        for row in np.argsort(-products, kind="stable")[: k + 1]
        if row != query
    ][:k]
