"""Brute-force reference implementations of the operators. They share no code with the library."""

import base64
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name="byte_bpe_50k.json"):
    hf_tokenizer = Tokenizer.from_file(vocabulary_path(name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text, name="byte_bpe_50k.json"):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def ranks(name="byte_bpe_multi_50k.tiktoken"):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tiktoken_encoding(token_ranks):
    return tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


def shingle_counts(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def weighted_jaccard(left, right):
    return (left & right).total() / (left | right).total()


def near_duplicate_classes(rows, threshold=0.8):
    """Compare all texts that share a shingle; return (doc_id, cluster's min ID, cluster size) per (doc_id, text)."""
    counts = {text or "": shingle_counts(text) for _, text in rows}
    inverted_index = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)
    clusters = {text: {text} for text in counts}
    for a, b in {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and weighted_jaccard(counts[a], counts[b]) >= threshold
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    ids_by_cluster = defaultdict(list)
    for doc_id, text in rows:
        ids_by_cluster[id(clusters[text or ""])].append(doc_id)
    return [
        (doc_id, min(set(ids) - {None}, default=None), len(ids))
        for ids in ids_by_cluster.values()
        for doc_id in ids
    ]


def word_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "base_failed": len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    }


def pattern_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = [
            digit * (1 + i % 2) for i, digit in enumerate(reversed(get_digits(value)))
        ]
        return sum(digit - 9 if digit > 9 else digit for digit in doubled) % 10 == 0

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])
