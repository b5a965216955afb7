"""Brute-force reference implementations of the corpus operators, in plain Python."""

import hmac
import re
import string
import unicodedata
from collections import Counter, defaultdict
from hashlib import sha256, sha384
from itertools import combinations

import numpy as np
import xxhash

from tests.llm.support import words


def smallest_reachable(nodes, edges) -> dict:
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    labels = {}
    for start in sorted({*nodes, *neighbours}):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def text_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeats = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def simhash(text: str | None) -> int:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - 2, 1) if tokens else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(hashes: dict[int, int], distance: int = 3) -> dict[int, int]:
    pairs = combinations(hashes, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= distance
    ]
    return smallest_reachable(hashes, edges)


def remove_repeated_spans(docs: list[tuple], width: int = 50) -> list[tuple]:
    """Return (doc_id, byte count, removed spans, remaining bytes) for each row."""
    rows = [
        (float("inf") if n is None else n, n, (text or "").encode()) for n, text in docs
    ]
    min_rank = {}
    for rank, _, data in rows:
        for i in range(len(data) - width + 1):
            min_rank[data[i : i + width]] = min(
                rank, min_rank.get(data[i : i + width], rank)
            )
    results = []
    for rank, doc_id, data in rows:
        mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if min_rank[data[i : i + width]] < rank:
                mask[i : i + width] = b"\1" * width
        spans = [run.span() for run in re.finditer(b"\1+", mask)]
        results.append(
            (doc_id, len(data), spans, bytes(b for b, m in zip(data, mask) if not m))
        )
    return results


def cosine_groups(
    vectors: dict[int, list], threshold: float = 0.9
) -> dict[int, tuple[int, int]]:
    """Return each id's link count and smallest reachable id. All vectors must be valid."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= threshold) & ~np.eye(len(ids), dtype=bool)
    labels = smallest_reachable(vectors, ids[np.argwhere(adjacency)].tolist())
    return {
        n: (int(degree), labels[n]) for n, degree in zip(vectors, adjacency.sum(axis=1))
    }


def redistribute_targets(
    sizes: dict, weights: dict, total: float, epochs: int = 3
) -> dict:
    targets = {}
    while remaining := [name for name in sizes if name not in targets]:
        scale = (total - sum(targets.values())) / (
            sum(weights[name] for name in remaining) or 1
        )
        capped = {
            n: epochs * sizes[n]
            for n in remaining
            if scale * weights[n] > epochs * sizes[n]
        }
        targets |= capped or {name: scale * weights[name] for name in remaining}
    return targets


def base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", f"(?ai){assign}", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(fields) -> str:
    return sha256_hex(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    leaves: list[str], fan_out: int = 3
) -> tuple[str, list[list[tuple]]]:
    """Return the root and each leaf's proof: its left and right siblings at every level."""
    level, width, proofs = leaves, 1, [[] for _ in leaves]
    while len(level) > 1:
        for rank, proof in enumerate(proofs):
            index = rank // width
            start = index - index % fan_out
            proof.append((level[start:index], level[index + 1 : start + fan_out]))
        level = [
            sha256_hex(*level[i : i + fan_out]) for i in range(0, len(level), fan_out)
        ]
        width *= fan_out
    return level[0], proofs


def manifest(docs: list[tuple], fan_out: int = 3) -> list[tuple]:
    """Return (row, leaf, subroot, root, proof) per (doc_id, source, lang, n_chars, text) row."""
    by_source = defaultdict(list)
    for row in sorted(docs, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    trees = [
        build_merkle_tree(list(map(leaf_of, by_source[name])), fan_out)
        for name in sources
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for row, proof in zip(by_source[name], proofs)
    ]


def verify_manifest(docs: list[tuple], get_received_text) -> list[tuple]:
    """Return the manifest report rows, verifying `get_received_text(row)` against each proof."""
    results = []
    for row, leaf, subroot, root, proof in manifest(docs):
        node_hash = leaf_of([*row[:-1], get_received_text(row)])
        for left, right in proof:
            node_hash = sha256_hex(*left, node_hash, *right)
        siblings = sha256_hex(
            *(digest for left, right in proof for digest in left + right)
        )
        results.append(
            (row[0], leaf, subroot, root, siblings, node_hash, node_hash == root)
        )
    return results


def presence_kernel(left: str, right: str, max_n: int) -> float:
    def ngrams(text: str) -> set[str]:
        chars = (
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in f" {text} "
        )
        cleaned = re.sub(" +", " ", "".join(chars))
        return {
            cleaned[i : i + n + 1] for i in range(len(cleaned)) for n in range(max_n)
        } - {" "}

    a, b = ngrams(left), ngrams(right)
    return len(a & b) / max(len(a) * len(b), 1) ** 0.5


def ordered_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    filled = [
        (n, pos is not None, pos or 0, role or "", text or "")
        for n, pos, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in filled if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the trie report rows, one per distinct conversation prefix."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves = Counter()
    savings = Counter()
    for node, ids in members.items():
        for ancestor in (node[:depth] for depth in range(len(node) + 1)):
            leaves[ancestor] += not children[node]
            savings[ancestor] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            children[node],
        )
        + (leaves[node], savings[node])
        + (
            sha256_hex(
                ",".join(str(n) for n in ids if len(conversations[n]) == len(node))
            ),
        )
        for node, ids in members.items()
    ]


def email_pseudonym(address: str, key: str) -> str:
    """Apply ten Feistel rounds to the ASCII letters and digits outside the top-level domain."""
    secret = hmac.digest(key.encode(), b"email", "sha256").hex()
    prefix, dot, tld = address.rpartition(".")
    charsets = string.digits, string.ascii_lowercase, string.ascii_uppercase
    alphabets = [
        next((chars for chars in charsets if char in chars), char)
        for char in prefix + dot
    ]
    state = [alphabet.index(char) for alphabet, char in zip(alphabets, prefix + dot)]
    radices = list(map(len, alphabets))
    for round_no in range(10):
        digest = sha384(
            f"{secret}|{round_no}|{radices}|{state[1 - round_no % 2 :: 2]}".encode()
        )
        seed = xxhash.xxh64_intdigest(digest.hexdigest().encode(), 42)
        for pos in range(round_no % 2, len(state), 2):
            shift = xxhash.xxh64_digest(pos.to_bytes(4, "little"), seed)
            state[pos] = (state[pos] + int.from_bytes(shift, signed=True)) % radices[
                pos
            ]
    return "".join(alphabet[i] for alphabet, i in zip(alphabets, state)) + tld


def likelihood_ratios(texts: list[str], trusted: list[str]) -> list[float]:
    """Return each text's mean log-likelihood ratio over unigrams and bigrams, without hashing."""

    def ngrams(text: str) -> list:
        tokens = re.findall(
            rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", text.encode()
        )
        return [*tokens, *zip(tokens, tokens[1:])]

    raw, target = (
        Counter(g for text in docs for g in ngrams(text)) for docs in (texts, trusted)
    )
    scale = target.total() / raw.total()
    ratios = {
        ngram: (0.95 * target[ngram] + 0.05 * scale * count + 10) / (scale * count + 10)
        for ngram, count in raw.items()
    }
    return [
        np.mean(np.log([ratios[ngram] for ngram in ngrams(text)])) for text in texts
    ]
