"""Unoptimized pure-Python reference implementations of the operators.

Documents are ``(doc_id, text)`` pairs, and each operator returns the expected rows of its query.
"""

import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from martspark.llm.chunks import resolve_tokenizer_path


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def load_reference_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def find_duplicate_positions(sequences, window):
    """Yield each ``(doc_id, tokens)`` with the positions in windows shared with a smaller ID."""
    min_doc_id_by_ngram = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_doc_id_by_ngram.setdefault(tokens[start : start + window], doc_id)
    for doc_id, tokens in sequences:
        positions = set()
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[tokens[start : start + window]] < doc_id
            ):
                positions.update(range(start, start + window))
        yield doc_id, tokens, positions


def suffix_array_dedup(docs, window=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, data, duplicate_positions in find_duplicate_positions(
        encoded_docs, window
    ):
        deduped_bytes = bytes(
            byte
            for position, byte in enumerate(data)
            if position not in duplicate_positions
        )
        n_spans = sum(
            position - 1 not in duplicate_positions for position in duplicate_positions
        )
        yield doc_id, len(data), len(duplicate_positions), n_spans, sha256(
            deduped_bytes
        ).hexdigest()


def substring_dedup(docs, window=50):
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in docs]
    for doc_id, words, duplicate_positions in find_duplicate_positions(
        tokenized_docs, window
    ):
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        yield doc_id, len(words), len(duplicate_positions), sha256(
            deduped_text.encode()
        ).hexdigest()


def quality_measurements(docs):
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        n_repeated = len(
            {start + offset for start in repeated_starts for offset in range(5)}
        )
        yield (
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(map((text or "").count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
            n_repeated,
            len(words) < 10 or 100 * n_repeated > 20 * len(words),
        )


def decontamination(docs, benchmark_items):
    def split_normalized_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[
                        words[start : start + size]
                    ] - {None}
        digest = sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        is_contaminated = len(matched_positions) > 0 and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, is_contaminated


def simhash(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 4]).encode(), 42):064b}"
        for i in shingle_starts
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    labels = {}
    for node in sorted(nodes):
        frontier = [] if node in labels else [node]
        labels.setdefault(node, node)
        while frontier:
            current = frontier.pop()
            unvisited_neighbors = [
                other
                for other in nodes
                if other not in labels and has_edge(current, other)
            ]
            labels.update(dict.fromkeys(unvisited_neighbors, node))
            frontier += unvisited_neighbors
    return labels


def simhash_dedup(docs, radius=4):
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    labels = connected_components(
        fingerprints,
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius,
    )
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id]) for doc_id, _ in docs
    ]


def encode_texts(texts):
    batch = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in load_reference_tokenizer().encode_batch(
            batch, add_special_tokens=False
        )
    ]


def token_counts(docs):
    for (doc_id, text), token_ids in zip(docs, encode_texts(text for _, text in docs)):
        yield doc_id, len((text or "").encode()), len(token_ids), len(token_ids) > 512


def token_output(docs):
    sorted_docs = sorted(docs, key=lambda doc: doc[0])
    offset = 0
    for (doc_id, _), token_ids in zip(
        sorted_docs, encode_texts(text for _, text in sorted_docs)
    ):
        yield doc_id, offset, len(token_ids) + 1, zlib.crc32(
            struct.pack(f"<{len(token_ids) + 1}I", *token_ids, 2)
        )
        offset += len(token_ids) + 1
