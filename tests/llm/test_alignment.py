"""Aligned tokens, compared with a search that tries every pair of tokens."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.alignment import alignment_report, common_ends, load_aligner
from tidemark.llm.corpus import tokenizer_file

PIECES = [
    " ", "  ", "\n", "\t", " \n", "a", "the", "'s", "'", "re", "é", "　", "漢", "1", ".", "!", "🎉", " I", "'ll",
    "<|endoftext|>", "▁", "<s>", "<0x0A>", "é", "\x00", "ation", "ing", " Berg",
]


def token_bytes(tokenizer, text):
    """Ids and bytes of a byte-level tokenizer's tokens, without the aligner's own tables."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [c for c in range(256) if c not in printable]
    value = {chr(c): c for c in printable} | {chr(256 + n): c for n, c in enumerate(others)}
    found = tokenizer.encode(text, add_special_tokens=False)
    return found.ids, [bytes(value[c] for c in token) for token in found.tokens]


def ranges(tokens):
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def slow_alignment(tokenizer, aligner, text):
    """Groups as text, all overlapping id pairs and both token counts."""
    nothing = "", Counter(), 0, 0
    if not text:
        return nothing
    ids_a, bytes_a = token_bytes(tokenizer, " " + text)
    ids_b = aligner._pieces.encode(text)
    bytes_b = [aligner._bytes[i] for i in ids_b]
    if b"".join(bytes_b) != f" {text}".encode():
        return nothing
    a, b = list(zip(ids_a, ranges(bytes_a))), list(zip(ids_b, ranges(bytes_b)))
    pairs = Counter((i, j) for i, (s, e) in a for j, (u, v) in b if s < v and u < e)
    groups, start = [], 0
    for end in sorted({e for _, (_, e) in a} & {e for _, (_, e) in b}):
        sides = [",".join(str(i) for i, (_, e) in side if start < e <= end) for side in (a, b)]
        groups.append("|".join(sides))
        start = end
    return ";".join(groups), pairs, len(a), len(b)


def test_common_ends_of_random_offsets():
    rng = random.Random(2)
    for _ in range(2000):
        last = rng.randint(1, 60)
        a, b = (sorted({last, *rng.sample(range(1, last + 1), rng.randint(0, last))}) for _ in "ab")
        i, j = common_ends(np.array(a), np.array(b))
        assert [a[x] for x in i] == [b[x] for x in j] == sorted({*a} & {*b})


def test_report_equals_a_search_over_all_pairs(spark, scratch):
    """Made-up texts full of odd white space and marks; some are null, empty, repeated or long."""
    rng = random.Random(5)
    texts = [None, "", "the same", "the same", " ", "x" * 5000, "words and " * 3000]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(700)]
    aligner = load_aligner()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [slow_alignment(tokenizer, aligner, text) if len(text or "") < 9000 else None for text in texts]
    aligner.known.clear()
    long = next(aligner.align([texts[6]]))
    codes = np.frombuffer(long[1], np.int64).tolist()
    expected[6] = long[0], Counter((code >> 32, code & 0xFFFFFFFF) for code in codes), long[2], len(aligner._pieces.encode(texts[6]))
    n_docs = Counter(pair for _, pairs, _, _ in expected for pair in pairs)
    most = defaultdict(int)
    for (a, _), n in n_docs.items():
        most[a] = max(most[a], n)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("mine"))
    rows = {row["doc_id"]: row for row in alignment_report(docs, aligner, f"{scratch}/a").collect()}
    assert len(rows) == len(texts)
    for i, (groups, pairs, n_a, n_b) in enumerate(expected):
        assert rows[i].asDict() == {
            "doc_id": i,
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": groups.count("|"),
            "n_links": pairs.total(),
            "n_best": sum(n for pair, n in pairs.items() if n_docs[pair] == most[pair[0]]),
            "count_sum": sum(n * n_docs[pair] for pair, n in pairs.items()),
            "groups_sha256": hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        }, texts[i]
    assert alignment_report(docs.limit(0), aligner, f"{scratch}/b").count() == 0
