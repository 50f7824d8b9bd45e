"""Token counts and alignments against the tokenizer libraries on whole texts."""

import os
import random
from collections import Counter

import pytest

from starmart.llm.alignment import align_tokens, count_links
from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.token_counts import token_count

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(BPE)


def mixed_texts(n, longest):
    rng = random.Random(3)
    parts = ["a", "hello", " world", "  ", "\n", "\t\n ", "'s", "'", "!?", "12", "é", "漢字", " ", "　", "\x1c", "▁", "😀", "<|endoftext|>", "<|endof", "<s>", "supercalifragilistic"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_spliced_chunks_equal_whole_texts(library):
    bpe, rng = ByteBpe(open(BPE).read()), random.Random(5)
    for text in mixed_texts(400, 150):
        chunk = rng.choice([3, 8, 40])
        assert bpe.encode(text, chunk, rng.randint(1, chunk)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_counts(corpus, library):
    texts = [None, "", " ", "<|endoftext|> twice <|endoftext|>", "word " * 60_000, "ab" * 150_000, " " * 200_000 + "x", *mixed_texts(30, 60)]
    docs = corpus(list(enumerate(texts)))
    got = dict(docs.select("doc_id", token_count(docs["text"], BPE)).collect())
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert docs.limit(0).select(token_count(docs["text"], BPE)).count() == 0


def expected_alignments(texts, library):
    """Groups and linked pairs of each text, from a plain walk over all tokens."""
    import sentencepiece

    from starmart.llm.byte_bpe import byte_of_character

    library.encode_special_tokens = True
    byte, pieces = byte_of_character(), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    out = []
    for text in texts:
        a, b = library.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        raw_a = [bytes(byte[c] for c in library.id_to_token(i)) for i in a]
        raw_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            out.append(([], []))
            continue
        spans = []
        for raw in (raw_a, raw_b):
            at, side = 0, []
            for part in raw:
                side.append((at, at + len(part)))
                at += len(part)
            spans.append(side)
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [([i for i, s in zip(a, spans[0]) if low < s[1] <= high], [i for i, s in zip(b, spans[1]) if low < s[1] <= high]) for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s in zip(a, spans[0]) for j, t in zip(b, spans[1]) if s[0] < t[1] and t[0] < s[1]]
        out.append((groups, links))
    library.encode_special_tokens = False
    return out


@pytest.mark.parametrize("share", [2 ** -20, 0.01, 2])  # all pairs frequent, some, none
def test_alignments_equal_a_plain_walk(corpus, library, monkeypatch, share):
    monkeypatch.setattr("starmart.llm.alignment.FREQUENT_SHARE", share)
    monkeypatch.setattr("starmart.llm.alignment.SLICE", 500)
    texts = [None, "", " ", "The quick brown fox", "The quick brown fox", "a" * 700, *mixed_texts(60, 25)]
    expected = expected_alignments(texts, library)
    counts = Counter(pair for _, links in expected for pair in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = {}
    for i, (groups, links) in enumerate(expected):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        n_a, n_b = (sum(len(g[k]) for g in groups) for k in (0, 1))
        rows[i] = (written, n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links))
    got = {r[0]: tuple(r)[1:] for r in count_links(align_tokens(corpus(list(enumerate(texts))), BPE, PIECES)).collect()}
    assert got == rows and sum(bool(g) for g, _ in expected) > 30


def test_texts_that_end_in_a_single_space_are_aligned(corpus, library):
    texts = ["foo ", "a b ", "a ", "foo"]
    got = {r["doc_id"]: (r["n_a"], r["n_b"]) for r in align_tokens(corpus(list(enumerate(texts))), BPE, PIECES).collect()}
    assert got == {i: tuple(sum(len(g[k]) for g in groups) for k in (0, 1)) for i, (groups, _) in enumerate(expected_alignments(texts, library))}
    assert all(min(n) > 0 for n in got.values())


def test_no_texts_to_align(corpus):
    assert count_links(align_tokens(corpus([]), BPE, PIECES)).count() == 0
