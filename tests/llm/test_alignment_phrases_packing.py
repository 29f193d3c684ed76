"""Token alignment, phrase mining and best-two-fit packing against brute force on rows made up for these tests."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dayloom.llm import best_two_fit, phrase_mining, token_alignment
from dayloom.llm.token_ids import tokenizer_file

PROSE = " ".join(f"word{i} and then some{i % 7}" for i in range(60))
TEXTS = [
    PROSE, PROSE, None, "", "   ", " a", "Hi", "é日本🙂 \n\n  x", "a" * 3000, "with ▁ inside", "<|endoftext|> <s> </s> <unk>", "ends with space ",
    PROSE * 9, "tab\tand\r\nline", "don't 'll  x y 　z", "\u0000 nul",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", 7, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length int, links string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def byte_alphabet():
    """The character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def test_alignment_equals_brute_force(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "LANE", 5)
    a_lib = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a_lib.encode_special_tokens = True
    b_lib = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters, aligned, pairs = byte_alphabet(), {}, Counter()
    for i, text in enumerate(TEXTS):
        aligned[i] = ([], [], [], "")
        if not text:
            continue
        a, b = a_lib.encode(" " + text, add_special_tokens=False).ids, b_lib.encode(text)
        raw_a = [bytes(letters[c] for c in a_lib.id_to_token(x)) for x in a]
        pieces = [b_lib.id_to_piece(x) for x in b]
        raw_b = [bytes([int(p[3:5], 16)]) if b_lib.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            continue
        ends = [np.cumsum([len(r) for r in raw]).tolist() for raw in (raw_a, raw_b)]
        links = [(x, y) for x, e in zip(a, ends[0]) for y, f in zip(b, ends[1]) if e == f]
        groups, at = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, es) if at < e <= cut) for ids, es in zip((a, b), ends)))
            at = cut
        aligned[i] = (a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest())
        pairs.update(links)
    best = Counter()
    for (_, y), n in pairs.items():
        best[y] = max(best[y], n)
    found = by_id(token_alignment.score_links(token_alignment.align_documents(docs)))
    assert aligned[9][0] == [] and aligned[10][0]
    for i, (a, b, links, digest) in aligned.items():
        want = (len(a), len(b), digest, len(links), sum(pairs[x] == best[x[1]] for x in links), sum(pairs[x] for x in links))
        assert tuple(found[i])[1:] == want, i


def brute_phrases(rows, least):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            total[lang] += len(found)
            counts.update((lang, tuple(found[i : i + n])) for n in range(1, 5) for i in range(len(found) - n + 1))
    out = []
    for (lang, phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        cuts = [(2000000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        inside = any(
            x == lang and len(p) > len(phrase) and 100 * f >= 80 * a and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))
            for (x, p), f in counts.items() if f >= least
        )
        if not inside:
            score, k = min(cuts)
            out.append((lang, score, a, " ".join(phrase), counts[lang, phrase[:k]], counts[lang, phrase[k:]], total[lang]))
    return sorted(out, key=lambda r: (r[0], -r[1], -r[2], r[3].encode()))


@pytest.mark.parametrize("shared", [1 << 22, 0])
def test_phrases_equal_brute_force(spark, monkeypatch, shared):
    monkeypatch.setattr(phrase_mining, "MOST_SHARED", shared)
    random = np.random.default_rng(2)
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    vocabulary = ["Up", "to", "date", "New", "york", "a", "é", "of-the", "z"]
    texts = ["".join(f"{random.choice(vocabulary)}{random.choice(marks)}" for _ in range(random.integers(0, 80))) for _ in range(60)]
    rows = [(random.choice(["en", "de", "und"]), t) for t in [*texts, *texts[:20], None, ""]]
    table = [(i, t, None if lang == "und" else str(lang)) for i, (lang, t) in enumerate(rows)]
    found = phrase_mining.mine_phrases(spark.createDataFrame(table, "doc_id long, text string, lang string"), least=5, most=40).orderBy("lang", "rank").collect()
    got = [(r["lang"], r["score"], r["a"], r["phrase"], r["l"], r["r"], r["n"]) for r in found]
    want = brute_phrases([(str(lang), t) for lang, t in rows], 5)
    assert got == [r for lang in ("de", "en", "und") for r in [w for w in want if w[0] == lang][:40]]
    assert len(got) > 40


def test_whole_documents_are_packed(docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = best_two_fit.pack_whole_documents(docs, with_ids=True).collect()
    sequences: dict[int, list[tuple[int, int]]] = {}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert all(r["length"] == 1024 for r in pieces[1:]) and pieces[0]["length"] == (len(ids) - 1) % 1024 + 1
        for r in pieces:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert r["ids"] == part and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert sum(r["length"] for r in pieces) == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024


def one_by_one(lengths, capacity):
    """Best-two-fit over single pieces."""
    left, made = sorted(lengths, reverse=True), []
    while left:
        chosen, room = [], capacity
        for n in list(left):
            if n <= room:
                chosen.append(n)
                left.remove(n)
                room -= n
        least, gap = min(chosen), room + min(chosen)
        sums = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1 :] if least < a + b <= gap]
        if room and len(chosen) > 1 and sums:
            _, a, b = max(sums)
            chosen.remove(least)
            left.append(least)
            for n in (a, b):
                left.remove(n)
                chosen.append(n)
            left.sort(reverse=True)
        made.append(sum(chosen))
    return made


def test_fillings_equal_packing_every_piece():
    random = np.random.default_rng(1)
    for _ in range(60):
        lengths = random.integers(1, 41, random.integers(1, 80)).tolist()
        plan = best_two_fit.fill_sequences(dict(Counter(lengths)), 40)
        held = Counter()
        for filling, times in plan:
            assert sum(n * k for n, k in filling.items()) <= 40
            held.update({n: k * times for n, k in filling.items()})
        assert held == Counter(lengths)
        assert sorted(sum(n * k for n, k in p.items()) for p, t in plan for _ in range(t)) == sorted(one_by_one(lengths, 40))


def test_empty_table(docs):
    none = docs.limit(0)
    assert best_two_fit.pack_whole_documents(none).count() == 0
    assert token_alignment.score_links(token_alignment.align_documents(none)).count() == 0
    assert phrase_mining.mine_phrases(none).count() == 0
