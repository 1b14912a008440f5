"""Tokenizer alignment against a plain one of whole texts, with the same vocabulary in another library."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from payweave.llm import alignment as al


def plain(folder, text):
    """Groups and overlapping pairs of one text, token by token, or nothing where bytes are lost."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not plain.__dict__:
        plain.a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        plain.a.encode_special_tokens = True
        plain.b = SentencePieceProcessor(model_file=os.path.join(folder, al.SENTENCE_PIECE))
        plain.both = al.Tokenizers(os.path.join(folder, al.BYTE_LEVEL), os.path.join(folder, al.SENTENCE_PIECE))
    if not text:
        return "", Counter()
    a, b = plain.a.encode(" " + text, add_special_tokens=False).ids, plain.b.encode(text)
    if b"".join(plain.both.b_bytes[i] for i in b) != (" " + text).encode():
        return "", Counter()
    spans = []
    for ids, lengths in ((a, plain.both.a_lengths), (b, plain.both.b_lengths)):
        ends = np.cumsum(lengths[ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = Counter((x, y) for s, e, x in spans[0] for t, f, y in spans[1] if max(s, t) < min(e, f))
    groups, start = [], 0
    for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in spans))
        start = end
    return ";".join(groups), links


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = ["the", "wind", "Straße", "中文字", "😀", "<s>", "<|endoftext|>", "\n", "  ", " ", "'s", "1234", "Ñandú", "\t",
             "\xa0", "\x85", "\x00", "▁", "antidisestablishmentarianism", "a.b,c", "x" * 50, "​", "é"]
    return [None, "", " ", "a", "   b  "] + [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randint(1, 30)))
                                             for _ in range(300)]


def test_groups_and_corpus_counts(spark, texts, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "the wind", "x", 1), (7, texts[7], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string, n_a long")
    want = [plain(folder, row[1]) for row in rows]
    total = Counter()
    for _, links in want:
        total.update(links)
    best = {}
    for (_, b), n in total.items():
        best[b] = max(n, best.get(b, 0))
    found = Counter(map(tuple, al.score_links(al.align_tokenizers(docs)).collect()))
    assert found == Counter(
        (row[0], *(sum(len(g.split("|")[k].split(",")) for g in groups.split(";") if g) for k in (0, 1)),
         len(groups.split(";")) if groups else 0, groups, sum(links.values()),
         sum(n for pair, n in links.items() if total[pair] == best[pair[1]]),
         sum(n * total[pair] for pair, n in links.items())) for row, (groups, links) in zip(rows, want))
    assert al.align_tokenizers(docs.limit(0)).count() == 0


def test_long_texts_are_cut_without_a_trace(texts, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    monkeypatch.setattr(al, "BLOCK", 40)
    long = " ".join(text for text in texts if text and "▁" not in text)
    groups, links = plain(folder, long[:20_000])
    found, counts = plain.both.align_long(long[:20_000]), Counter()
    for pair, n in zip(found.pairs.tolist(), found.times.tolist()):
        counts[divmod(pair, al.PAIR)] += n
    assert (found.groups, counts) == (groups, links)


@pytest.mark.parametrize("text", ["word " * 500_000, " " * 300_000, "x" * 300_000, "中" * 100_000])
def test_very_long_texts(text):
    plain(os.environ["TOKENIZER_DIR"], "")
    folder = os.environ["TOKENIZER_DIR"]
    both = al.Tokenizers(os.path.join(folder, al.BYTE_LEVEL), os.path.join(folder, al.SENTENCE_PIECE))
    found = both.align_long(text)
    assert found.n_a and found.times.sum() == found.n_a + found.n_b - found.n_groups
