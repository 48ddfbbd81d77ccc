"""Packing, token alignment and hard negatives against plain versions of their definitions."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from cellscope.llm import hard_negatives, jobs, packing, token_alignment
from cellscope.llm.piece_codec import read_model
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Made up for the test: odd white space, special tokens in texts, marks, other alphabets.
TEXTS = [
    None, "", " ", "\n", "x", " x", "  two  spaces  ", "It's a <|endoftext|> <s> test.\tTab", "a▁b", "\n\n a\n b \n", "a  b  \n\n c\r\n\t d ",
    "漢字 かな 😀x é à b", "naïve  x 　y", "\x00 a\x1c b", "ΑΣ. 's!'s don't*** x!?*", "Ünï̈ ÿŸ µm 12345.67%", "the same words", "the same words",
    "the other words " * 900, "x" * 3000, "A final. Text, with\nlines\nand words.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(5 * k % 21, text, 1, "own") for k, text in enumerate(TEXTS)] + [(None, "no id here", 2, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int, chunk string").repartition(3)


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def file_of(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def test_sequences_hold_every_token_once(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = jobs.packed_sequences(spark, scratch).collect()
    tokenizer = library("word_bpe_49k.json")
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(want[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: len(ids) for i, ids in want.items()} == {i: sum(n for _, n in own) for i, own in pieces.items()}
    for own in [*pieces.values(), *sequences.values()]:
        own.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *own], own, strict=False))
    lengths = [sum(n for _, n in own) for own in sequences.values()]
    assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)


def test_windows_are_nearly_equal():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 900, 700)
    loads = np.bincount(packing.differenced(sizes, 150), weights=sizes)
    assert loads.size == 150
    assert loads.max() - loads.min() < 0.05 * loads.mean()


@pytest.mark.parametrize("sizes", [[2048], [2047, 1], [5000], [1] * 5000, [1500] * 9, [2047] * 40])
def test_sequences_need_no_padding(sizes):
    docs = (packing.Piece(k, 0, np.full(n, k, "<u4"), n) for k, n in enumerate(sizes))
    lengths = [sum(p.ids.size for p in own) for own in packing.sequences(docs, 2048, group=4)]
    assert sum(lengths) == sum(sizes)
    assert all(n & (n - 1) == 0 for n in lengths)
    assert len(lengths) <= sum(sizes) // 2048 + 11


def test_size_of_sequences_is_a_power_of_two(docs):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(docs, lambda texts: [], size=1000)


def plain_alignment(text, a, b):
    """Ids of groups and links of one text by comparing all spans."""
    want = b" " + text.encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids
    a_bytes, b_bytes = [a.bytes_of[i] for i in ids], []
    b_ids = b.encode(text)
    for i in b_ids:
        b_bytes.append(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
    if not text or b"".join(a_bytes) != want or b"".join(b_bytes) != want:
        return 0, 0, [], ""
    spans = []
    for parts in (a_bytes, b_bytes):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append(list(zip([0, *ends], ends, strict=False)))
    links = [(ids[i], b_ids[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
        own = [",".join(str(i) for i, (s, _) in zip(which, span, strict=True) if start <= s < end) for which, span in ((ids, spans[0]), (b_ids, spans[1]))]
        groups.append("|".join(own))
        start = end
    return len(ids), len(b_ids), links, ";".join(groups)


class Bytes:
    """The byte-level tokenizer with the bytes of each token."""

    def __init__(self):
        self.tokenizer = library("byte_bpe_50k.json")
        self.tokenizer.encode_special_tokens = True
        self.encode = self.tokenizer.encode
        aligner = token_alignment.Aligner(file_of("byte_bpe_50k.json"), read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
        self.bytes_of = aligner.a_bytes


@pytest.mark.parametrize("chunk", [2_000_000, 50])
def test_alignment_equals_all_spans(docs, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    a, b = Bytes(), SentencePieceProcessor(model_file=path)
    short = docs.where("text is null or length(text) < 4000")
    plain = {r.doc_id: plain_alignment(r.text or "", a, b) for r in short.collect()}
    held = Counter(pair for *_, links, _ in plain.values() for pair in set(links))
    best = defaultdict(int)
    for (first, _), n in held.items():
        best[first] = max(best[first], n)
    found = token_alignment.align(short, file_of("byte_bpe_50k.json"), read_model(path)).collect()
    assert len(found) == len(plain)
    for r in found:
        n_a, n_b, links, groups = plain[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (r.n_best, r.count_sum) == (sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links))


def test_alignment_job_hashes_groups(spark, docs, scratch):
    docs.where("doc_id in (0, 10) or doc_id is null").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.token_links(spark, scratch).collect()}
    a, b = Bytes(), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert found[0].groups_sha256 == ""
    assert found[None].groups_sha256 == hashlib.sha256(plain_alignment("no id here", a, b)[-1].encode()).hexdigest()


def plain_negatives(rows, anchors):
    """(anchor, positive, rank, negative, scores) by sorting all rows for each anchor."""
    out = []
    for i, label, vector in anchors:
        scored = sorted((-int(np.dot(vector, v)), j, other) for j, other, v in rows if j != i)
        for p, positive, _ in [own for own in scored if own[2] == label][:5]:
            near = [own for own in scored if own[2] != label and 80 * -p <= 100 * -own[0] <= 100 * -p][:5]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_full_sorting(spark, data_root):
    rows = []
    for r in spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding):
            rows.append((r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, np.floor(np.array(r.embedding, float) * 256)))
    found = sorted(tuple(r) for r in jobs.mined_negatives(spark, f"{data_root}/sf0.01").collect())
    assert found == plain_negatives(rows, [r for r in rows if r[0] % 100 == 0])


def test_hard_negatives_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(2)
    centres = rng.integers(-50, 50, (6, 5))
    vectors = [(centres[k % 6] + rng.integers(-4, 5, 5)).astype(float) for k in range(300)]
    vectors[10:20] = [vectors[9]] * 10
    rows = [(k, k % 3, v) for k, v in enumerate(vectors)]
    odd = [(900, None, [1.0]), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan")]), (904, 1, [float("inf")]), (None, 1, [1.0] * 5)]
    table = spark.createDataFrame([(i, label, v.tolist()) for i, label, v in rows] + odd, "vec_id long, label int, vector array<double>")
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0 or vec_id = 901")).collect()
    assert sorted(tuple(r) for r in found) == plain_negatives(rows, rows[::10])


def test_trees_cover_their_rows():
    rng = np.random.default_rng(8)
    for vectors in (rng.normal(size=(500, 8)), np.repeat(rng.normal(size=(5, 3)), 60, axis=0), np.zeros((40, 2)), np.zeros((1, 2))):
        tree = hard_negatives.CoverTree(vectors)
        for ball in range(tree.starts.size):
            rows = tree.order[tree.starts[ball] : tree.ends[ball]]
            assert (np.linalg.norm(vectors[rows] - tree.centres[ball], axis=1) <= tree.radii[ball] + 1e-6).all()
        leaves = np.flatnonzero(tree.first == tree.last)
        assert sum(tree.ends[leaves] - tree.starts[leaves]) == len(vectors)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert packing.pack(none, lambda texts: []).count() == 0
    assert token_alignment.align(none, file_of("byte_bpe_50k.json"), read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.hard_negatives(vectors, vectors).count() == 0
