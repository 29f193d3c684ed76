"""Corpus operators against brute force on small rows made up for these tests."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dayloom.llm import exact_dedup, language_model, licence_scan, near_duplicates, packing
from dayloom.llm import personal_data, quality_rules, repeated_passages, sentence_pieces, token_files
from dayloom.llm.tables import work_dir
from dayloom.llm.token_ids import TextEncoder, tokenizer_file

PROSE = " ".join(f"word{i} and then some{i % 7}" for i in range(60))
# Invented addresses and numbers.
PRIVATE = "write to ann.b@mail.example.com or 10.0.0.7, call +1 (555) 555-0100, card 4111 1111 1111 1111"
TEXTS = [PROSE, PROSE, PROSE.replace("word30 ", "other "), None, "", "   ", "Hi", PRIVATE, "Under the MIT License. " + PROSE[:200], "é日本🙂 \n\n  x", "a" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "src", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string").repartition(3)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_pieces_equal_the_library(docs):
    library = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for i, row in by_id(sentence_pieces.encode_documents(docs)).items():
        ids = library.encode(TEXTS[i] or "", add_eos=True)
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))


def test_ids_of_long_words_whose_hashes_agree():
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    words = [word, word.translate(str.maketrans("ab", "ba"))]
    raw = [w.encode() for w in words]
    with open(tokenizer_file("byte_bpe_50k.json"), "rb") as file:
        encoder = TextEncoder(file.read())
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for text, one in zip(words, raw):
        assert encoder.encode([one])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for i, row in sorted(by_id(token_files.write_token_files(docs, work_dir(spark, "files"), tokenizer_file("byte_bpe_50k.json"))).items()):
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start
        assert token_files.SequenceReader(row["file"]).ids(row["first"], row["n_tokens"]).tolist() == ids
        start += len(ids)


def test_packed_pieces_tile_documents_and_sequences(docs):
    rows = packing.pack_documents(docs).collect()
    for key, first in (("doc_id", "start"), ("sequence_id", "offset")):
        groups: dict[int, list[tuple[int, int]]] = {}
        for r in rows:
            groups.setdefault(r[key], []).append((r[first], r["length"]))
        for pieces in groups.values():
            at = 0
            for begin, length in sorted(pieces):
                assert begin == at
                at += length
            assert key == "doc_id" or at <= packing.SEQUENCE


def test_copies_keep_the_largest_id(docs):
    found = by_id(exact_dedup.copy_verdicts(docs))
    assert [(found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) for i in (0, 1, 2, 3, 4)] == [(1, 2, False), (1, 2, True), (2, 1, True), (4, 2, False), (4, 2, True)]
    assert sorted(r["doc_id"] for r in exact_dedup.drop_copies(docs.union(docs)).collect()) == [1, 2, 4, 5, 6, 7, 8, 9, 10]


def test_near_duplicates_share_a_component(docs):
    found = by_id(near_duplicates.near_duplicates(docs))
    assert [found[i]["component_id"] for i in range(11)] == [0, 0, 0, *range(3, 11)]
    assert [found[i]["n_shingles"] for i in (3, 5, 6)] == [0, 0, 1]


def test_near_duplicates_without_usable_ids(spark):
    other = PROSE.replace("word", "term")
    texts = [PROSE, PROSE.replace("word30 ", "other "), other, other.replace("term30 ", "other ")]
    for ids in ([1, 2, 1, 3], [None, None, 1, 2]):
        rows = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        described = near_duplicates.describe(rows)
        sets = near_duplicates._sets(rows, described, described.select("node")).collect()
        wanted = {near_duplicates.shingle_sets([t.encode()])[0].tobytes() for t in texts}
        assert len(sets) == 4 and {bytes(r["elements"]) for r in sets} == wanted


def test_sets_at_the_least_similarity_share_a_signature():
    random = np.random.default_rng(5)
    # Common elements, and those that only one of the two sets has: 0.8 each time.
    for common, left, right in [(4, 0, 1), (8, 1, 1), (16, 0, 4), (24, 3, 3), (40, 5, 5), (40, 0, 10), (80, 10, 10), (400, 50, 50)]:
        for _ in range(400):
            drawn = random.integers(0, 1 << 64, common + left + right, np.uint64)
            a, b = np.sort(drawn[: common + left]), np.sort(np.append(drawn[:common], drawn[common + left :]))
            assert 5 * len(np.intersect1d(a, b)) == 4 * len(np.union1d(a, b))
            assert len(np.intersect1d(near_duplicates.signatures(a), near_duplicates.signatures(b))), (common, left, right)


def test_near_duplicates_equal_brute_force(spark):
    random = np.random.default_rng(4)
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for group in range(12):
        # Documents of a group share words, all documents a passage of varying share.
        base = [f"g{group}w{i}" for i in range(int(random.integers(5, 60)))]
        for _ in range(14):
            words = base + passage[: int(random.integers(0, 40))]
            for at in random.integers(0, len(words), int(random.integers(0, 4))):
                words[at] = f"x{random.integers(1000)}"
            texts.append(" ".join(words))
    sets = [{" ".join(w[i : i + 5]) for i in range(len(w) - 4)} or {t} for t in texts for w in [t.split()]]
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if least[i] != least[j] and 5 * len(a & b) >= 4 * len(a | b):
                joined = least[i], least[j]
                least = [min(joined) if x in joined else x for x in least]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(texts))] == least
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_personal_data_spans(docs):
    found = by_id(personal_data.find_personal_data(docs))
    assert [s.split(":")[0] for s in found[7]["pattern_spans"].split(",")] == ["email", "ip", "phone", "card"]
    assert found[7]["masked"] == "write to [email] or [ip], call [phone], card [card]"
    assert all(found[i]["spans"] == "" for i in range(11) if i != 7)


def test_a_phone_number_written_in_two_ways(spark):
    # Invented numbers.
    texts = [f"call +1 (555) 555-{i:04} or (555) 555-{i:04} today" for i in range(100, 140)]
    found = by_id(personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert {r["masked"] for r in found.values()} == {"call [phone] or [phone] today"}


def test_licence_phrase(docs):
    row = by_id(licence_scan.scan_licences(docs))[8]
    assert (row["n_base"], row["first_word"], row["base_labels"]) == (1, 0, "mit")


def test_licence_notices_with_changes(spark):
    gnu = "You can redistribute it and/or modify it under the terms of the GNU %s as published by the Free Software Foundation"
    charge = "Permission is hereby granted, free of charge, to any person "
    cases = [
        ("Redistribution and use in source and binary forms of the software as well as documentation, with or without modification, are permitted provided that the following conditions are met", "bsd"),
        (charge + "obtaining a copy of this software and associated documentation files", "mit"),
        (charge + "or organization obtaining a copy of the software and accompanying documentation covered by this license", "bsl-1"),
        (gnu % "General Public License", "gpl"),
        (gnu % "Lesser General Public License", "lgpl"),
        (gnu % "Affero General Public License", "agpl"),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
        ("Licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
        ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License", "cc-by-nc-sa"),
        ("The software is provided with source and binary forms; modification is permitted under conditions", ""),
    ]
    rows = spark.createDataFrame([(i, f"{PROSE} {text}. {PROSE}") for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    found = by_id(licence_scan.scan_licences(rows))
    assert [found[i]["labels"] for i in range(len(cases))] == [label for _, label in cases]
    assert all(r["n_base"] == 0 and r["base_labels"] == "" for r in found.values())


def test_passages_of_earlier_documents_go(docs):
    found, seen = by_id(repeated_passages.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        strings = [raw[k : k + 50] for k in range(len(raw) - 49)]
        gone = {k + n for k, s in enumerate(strings) if s in seen for n in range(50)}
        assert bytes(found[i]["kept"]) == bytes(c for k, c in enumerate(raw) if k not in gone)
        seen.update(strings)


def test_texts_without_a_common_passage_stay_whole(spark):
    # Equal 25 bytes in surroundings whose 32-bit hashes once agreed.
    texts = [
        "fyjcfbckfedsutworkbmnsgidipyisnkdblaxiymzeqxygsnmdkyolcjqwddlmuejrgrbcaqcdf",
        "zsovofblwtqrijscvhsauvvczipyisnkdblaxiymzeqxygsnmdbyfipficpjgwdwrxrkrgzglza",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_passages.remove_repeats(rows).collect()] == [0, 0]


def test_passages_equal_brute_force_with_common_strings(spark):
    random = np.random.default_rng(9)
    common = ["".join(random.choice(list("abcd"), n)) for n in (25, 30, 49, 50, 51, 70, 90)]
    texts = ["".join(str(random.choice(common)) if random.random() < 0.5 else "".join(random.choice(list("ab"), random.integers(1, 30))) for _ in range(8)) for _ in range(150)]
    found, seen = by_id(repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))), set()
    for i, text in enumerate(texts):
        strings = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = {k + n for k, s in enumerate(strings) if s in seen for n in range(50)}
        assert bytes(found[i]["kept"]).decode() == "".join(c for k, c in enumerate(text) if k not in gone)
        seen.update(strings)


def test_stages_keep_columns_of_any_name(spark):
    names = ["n_words", "spans", "distance", "center_x", "copy_id", "kept_id", "kept", "masked", "other_columns", "a.b", "component_id"]
    rows = [(i, t, "en", "src", 1, *(f"{n}{i}" for n in names)) for i, t in enumerate([PROSE, PROSE + " more", PROSE.replace("word", "term")])]
    columns = ["doc_id long", "text string", "lang string", "source string", "n_chars int", *(f"`{n}` string" for n in names)]
    docs = spark.createDataFrame(rows, ", ".join(columns))
    stages = (quality_rules.keep_good, exact_dedup.drop_copies, near_duplicates.drop_near_duplicates, personal_data.mask_documents)
    for stage, left in zip(stages, ([0, 1, 2], [0, 1, 2], [0, 2], [0, 1, 2])):
        found = stage(docs)
        assert found.columns == docs.columns
        assert sorted((r["doc_id"], *list(r)[5:]) for r in found.collect()) == [(r[0], *r[5:]) for r in rows if r[0] in left], stage.__name__


def test_quality_counts_and_limits(docs):
    found = by_id(quality_rules.judge(docs))
    assert (found[0]["n_words"], found[0]["kept"], found[3]["n_words"], found[3]["base_failed"]) == (240, True, 0, True)


def test_language_model_covers_every_document(docs):
    found = by_id(language_model.score_documents(docs))
    assert found[3]["n_tokens"] == 1 and found[0]["n_tokens"] == 241
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in found.values())


def test_language_model_knows_word_order(spark):
    """Held-out texts are likelier under the model than under plain counts, and than with their words shuffled."""
    rng = np.random.default_rng(3)
    follows = rng.integers(0, 300, (300, 3))

    def walk(size: int) -> list[str]:
        at, found = 0, []
        for choice in rng.integers(0, 3, size):
            at = follows[at, choice]
            found.append(f"w{at}x{at % 17}")
        return found

    texts = {i: walk(60) for i in range(800)}
    unseen = [i for i in texts if crc32(str(i).encode()) % 7 == 2]
    # Shuffled copies get ids of held-out documents too, so that the model does not learn from them.
    free = (i for i in range(10_000, 20_000) if crc32(str(i).encode()) % 7 == 2)
    shuffled = {next(free): i for i in unseen}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(j, " ".join(rng.permutation(texts[i]))) for j, i in shuffled.items()]
    found = by_id(language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)))
    assert all(found[j]["held_out"] and found[i]["score"] > found[j]["score"] + 10 for j, i in shuffled.items())
    assert all(found[i]["score"] > found[i]["base_score"] + 10 for i in unseen)
    assert all(abs(found[i]["base_score"] - found[j]["base_score"]) < 1e-6 for j, i in shuffled.items())


def test_texts_are_kept_as_blocks_of_bounded_size(monkeypatch):
    """Blocks hold every token in order, in less space than the texts, and no more than a slice of texts each."""
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 1000)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"Word{i}" for i in rng.zipf(1.3, 40_000) % 5000) for _ in range(8)] + [None, ""]
    rows = pa.RecordBatch.from_pydict({"part": [3] * 10, "doc_id": list(range(10)), "held_out": [False, True] * 5, "text": texts})
    found = list(language_model._to_blocks(iter([rows])))
    opened = list(language_model._opened(iter(found)))
    keys, sizes = language_model.tokens([(t or "").encode() for t in texts])
    assert len({b.number for b in opened}) == len(found) > 1
    assert np.array_equal(np.concatenate([b.keys for b in opened]), keys)
    assert np.array_equal(np.concatenate([b.sizes for b in opened]), sizes)
    assert sum(b.nbytes for b in found) < sum(len(t or "") for t in texts) / 3


def test_chances_after_a_word_add_up_to_one():
    words = language_model.tokens([b"a bb", b"a cb", b"a bb", b"c bb", b"a bb", b"a cb", b"a cb", b"a db"])[0]
    pairs, n = np.unique(language_model.pair_numbers(words)[words != 0], return_counts=True)
    chance, left = language_model.pair_chances(pairs, n)
    context = pairs & ~language_model.WORD_BITS
    for one in np.unique(context):
        assert np.isclose(chance[context == one].sum() + left[context == one][0], 1)
    assert (chance > 0).sum() >= 2


def test_empty_table(docs):
    none = docs.limit(0)
    for operator in (
        sentence_pieces.encode_documents, packing.pack_documents, exact_dedup.copy_verdicts, near_duplicates.near_duplicates,
        personal_data.find_personal_data, licence_scan.scan_licences, repeated_passages.remove_repeats, quality_rules.judge, language_model.score_documents,
    ):
        assert operator(none).count() == 0, operator.__name__
