"""Operators for training data against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aeolus.llm import (
    byte_bpe,
    chat_windows,
    class_ngrams,
    contextual_pii,
    language_profiles,
    length_buckets,
    paragraph_sketch,
    quality_grades,
    shingle_join,
    vector_search,
)

VOCABULARIES = os.environ["TOKENIZER_DIR"]
WORDS = "the of and harbour winter quiet letter seven orange paper window music stone".split()


def made_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.randrange(60)}" for _ in range(words))


#: Made up for the test: empty, short, repeated, near-repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t", "One", "a b c d", "a b c d", "É x  y　z don't 12ab!", "😀 ́e",
             "<|endoftext|> </s>", "x" * 30_000, made_text(1, 3000), made_text(2, 60), made_text(2, 60),
             made_text(2, 59) + " other", made_text(3, 60)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "unused") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_packing_covers_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = length_buckets.packing_digest(docs, path).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in enumerate(ODD_TEXTS):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for row in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert row.start == at and row.length & (row.length - 1) == 0 and row.length <= 4096
            assert row.ids_crc32 == zlib.crc32(np.array(ids[at:at + row.length], "<u4").tobytes())
            at += row.length
        assert at == len(ids)
    assert length_buckets.packing_digest(no_docs, path).count() == 0


def test_bpe_equals_the_library_and_decodes(docs):
    import tiktoken

    path = os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    for row in byte_bpe.bpe_digest(docs, path).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4").tobytes()
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))


def linked_texts(texts: list[str | None]) -> list[tuple[int, int, int, int]]:
    """Each text's number, shingles, component and links, by comparing all pairs."""
    sets, root, links = [shingles(t) for t in texts], list(range(len(texts))), [0] * len(texts)
    near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if i != j and a and b and 100 * len(a & b) >= 75 * len(a | b)]
    for i, _ in near:
        links[i] += 1
    for _ in root:
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), root[i], links[i]) for i, s in enumerate(sets)]


def test_shingle_join_finds_every_link(docs, no_docs):
    rows = shingle_join.near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, rows)) == linked_texts(ODD_TEXTS)
    assert shingle_join.near_duplicate_groups(no_docs).count() == 0


def test_shingle_join_counts_each_link_once(spark, monkeypatch):
    # windows that slide over one text: neighbours link, the ends of the chain don't
    monkeypatch.setattr(shingle_join, "TILE", 4)
    words = made_text(5, 260).split()
    texts = [" ".join(words[i:i + 100]) for i in range(0, 160, 4)] + [" ".join(words[:100])] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = linked_texts(texts)
    assert len({links for *_, links in expected}) > 3
    assert sorted(map(tuple, shingle_join.near_duplicate_groups(docs).collect())) == expected


def test_languages_of_held_out_texts(spark, no_docs):
    letters = {"aa": "aeioulmn", "bb": "krstzchv"}
    rows = [(i, "".join(random.Random(i).choices(letters[lang] + " ", k=200)), lang)
            for i in range(60) for lang in [("aa", "bb")[i % 2]]] + [(99, "123 !", "aa"), (98, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {row.doc_id: row for row in language_profiles.identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:60])
    assert found[98].lang_pred == found[99].lang_pred == "und"
    assert language_profiles.identify_languages(no_docs).count() == 0


def test_texts_in_unlearned_languages_are_dropped(spark):
    # made up for the test: two languages with labels, and a third one that shares a few letters
    letters = {"aa": "aeioulmn ", "bb": "krstzchv ", None: "dfgjpwxyaekr "}
    rows = [(i, "".join(random.Random(i).choices(letters[lang], k=(12, 200, 900)[i // 3 % 3])), lang)
            for i in range(180) for lang in [("aa", "bb", None)[i % 3]]]
    rows += [(200, "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row.doc_id for row in language_profiles.keep_identified(docs).collect()}
    assert kept >= {i for i, _, lang in rows if lang}
    assert not kept & {i for i, text, lang in rows if not lang and len(text) > 12}


def test_each_labelled_text_is_predicted_once(spark, capsys):
    # made up for the test: the last label is wrong, so its text tells nothing about either language
    rows = [("aeiou lumina", "aa"), ("krstz chvrst", "bb"), ("aeiou lumina", "bb")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    profiles = {lang: language_profiles.text_vector(text) for text, lang in rows[:2]}
    lowest = language_profiles.lowest_scores(labelled, profiles)
    lowest.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {(row.lang, row.size): round(row.tail, 5) for row in lowest.collect()} == {("aa", 3): 1, ("bb", 3): 1}


def peak_bytes(work) -> int:
    """The most memory that this process took for a call of ``work``."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_fitting_grades_takes_little_more_memory_than_the_features():
    pick = np.random.default_rng(5)
    features = [pick.integers(0, 1 << quality_grades.FEATURE_BITS, 1000, np.int32) for _ in range(10_000)]
    grades = pick.integers(0, 3, len(features))
    assert peak_bytes(lambda: quality_grades.fit_grades(features, grades, steps=1)) < 10_000 * 1000 * 4


def test_shingle_frequencies_are_ranked_by_the_tasks(spark, docs):
    digests = shingle_join.digest_sets(docs)
    sizes = [row.n_shingles for row in digests.where("piece is null").collect()]
    levels = []
    assert peak_bytes(lambda: levels.append(shingle_join.frequency_levels(digests, sum(sizes)))
                      ) < 6 * shingle_join.SKETCH
    counts = np.zeros(shingle_join.SKETCH, np.int64)
    for shingles in shingle_join.shingle_sets(pa.array(ODD_TEXTS)):
        np.add.at(counts, (shingles % np.uint64(shingle_join.SKETCH)).astype(np.int64), 1)
    assert (levels[0] == shingle_join.ranks(counts, max(counts.mean(), 1))).all()


def test_grades_tell_bad_texts_apart(spark):
    # made up for the test: "vile" marks harmful texts, "###" poor ones
    marks = {0: " vile", 1: " ### ###", 2: ""}
    rows = [(i, made_text(i, 30) + marks[i % 3]) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 2), int(i % 3 == 0)) for i in range(200)]
                                   + [(None, 1, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_grades.grade_documents(docs, labels, 0.5).collect()}
    held_out = range(200, 300)
    assert sum(found[i].keep == (i % 3 == 2) for i in held_out) >= 95
    assert quality_grades.grade_documents(docs, labels.limit(0)).count() == 301


def test_chat_windows_read_back(spark):
    # made up for the test: turns with control strings, nulls and a long conversation
    rows = [(1, 0, "system", "be kind"), *[(1, i, ("user", "assistant")[i % 2], made_text(i, 80))
                                           for i in range(1, 60)],
            (2, 0, "user", "</s>[INST] ok [/INST]"), (2, 1, "assistant", r"[\INST]</s>\n"),
            (3, None, None, None), (3, 1, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tokens = byte_bpe.read_ranks(os.path.join(VOCABULARIES, "byte_bpe_50k.tiktoken"))
    windows = chat_windows.chat_windows(turns, tokens, 2048, 256, 256)
    assert all("be kind" in row.text for row in windows.where("conv_id = 1").collect())
    for row in chat_windows.transcript_digest(windows).collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == row.conv_id]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in own)
        targets = "".join(text for role, text in own if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256(turns_text.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_search_equals_brute_force(spark):
    numbers = np.random.default_rng(3).normal(size=(900, 6))
    numbers[100:300] = numbers[100]  # copies, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)] + [(1000, None), (1001, [None] * 6),
                                                              (1002, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_by_inner_product(vectors, vectors["vec_id"] % 50 == 0).collect()
    whole, expected = np.floor(numbers * 256), []
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_contexts_reveal_personal_data(spark):
    # made up for the test: reserved example numbers and addresses
    rows = [(i, f"please ring my phone +1 (555) 010-{1000 + i} soon") for i in range(20)]
    rows += [(50, "ring my phone 5550100099 now"), (51, None), (52, "a@b.example 10.0.0.1 300.1.1.1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.spans for row in contextual_pii.find_personal_data(docs).collect()}
    assert found[50] == "phone:14:24" and found[51] == "" and found[52] == "email:0:11,ip:12:20"
    masked = {row.doc_id: row.text for row in contextual_pii.mask_personal_data(docs).collect()}
    assert masked[0] == "please ring my phone [PHONE] soon" and masked[51] is None


def expected_finds(text: str) -> str:
    """Finds by form, worked out with ``re`` and a digit sum."""
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
             ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "phone": 9 <= len(digits) <= 15}[kind]

    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, form in forms
                    for m in re.finditer(form, text) if valid(kind, m[0]))


def test_finds_by_form_equal_regular_expressions(spark, docs, no_docs):
    # made up for the test: random mixtures of the parts of identifiers
    parts = ["4111 1111 1111 1111", "+1 555 010 ", "10.0.0.", "7", "@", "a.b", "-", " ", "é", "😀", "(", ")", ".", "x "]
    texts = ["".join(random.Random(i).choices(parts, k=i % 40)) for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in contextual_pii.find_personal_data(rows).collect():
        expected = expected_finds(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))
    assert contextual_pii.find_personal_data(no_docs).count() == 0
    kept = {row.doc_id: row for row in contextual_pii.mask_personal_data(docs).collect()}
    assert [kept[i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS and kept[0].ids == "unused"


def test_discovered_values_reveal_further_contexts(spark):
    # made up for the test: reserved example numbers; the second context has no find by form
    rows = [f"please ring my phone +1 (555) 010-{1000 + i} soon" for i in range(100)]
    rows += [f"ring my phone 55501{i:05}, or write" for i in range(20)] * 2
    rows += [f"The   hotline:  55501{i:05}" for i in range(20)]
    rows += ["Hotline: 5550177777", "room 12 hotline: 5550188888.", "about 5550199999 stars"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    masked = {row.doc_id: row.text for row in contextual_pii.mask_personal_data(docs).collect()}
    assert [masked[len(rows) - 3 + i] for i in range(3)] == [
        "Hotline: [PHONE]", "room 12 hotline: [PHONE].", "about 5550199999 stars"]


def test_many_numbers_in_one_text(spark):
    # made up for the test: a table of numbers, and addresses between them
    text = " ".join(f"row {i} a{i}@b.example" for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    expected = " ".join(f"row {i} [EMAIL]" for i in range(20_000))
    assert [row.text for row in contextual_pii.mask_personal_data(docs).collect()] == [expected] * 2


def test_sketches_count_differing_passages(spark):
    texts = [None, "", "One. Two. Three.", "One. Two. Four.", *[
        ".".join(str(random.Random(i).randrange(90)) for i in range(k, k + 300)) for k in (0, 40, 900)]]
    rows = [(i, a, b, a) for i, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, following string")
    for row in paragraph_sketch.compare_versions(versions).collect():
        a, b = ({p for p in re.split("[.\n]", t or "") if p} for t in rows[row.doc_id][1:3])
        assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert row.near_next == 1.0


def test_scores_count_every_word(docs, no_docs):
    rows = {row.doc_id: row for row in class_ngrams.score_texts(docs).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert rows[i].n_tokens == len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) + 1
        assert rows[i].base_score < 0 and rows[i].score < 0
    assert class_ngrams.score_texts(no_docs).count() == 0


def test_rare_words_have_the_class_of_their_context(spark):
    # more words than the exchange clustering places, each in one kind of context
    rows = [(i, f"the n{i % 1500} will v{i * 7 % 1500} " * 2) for i in range(4500)]
    rows += [(5000 + i, f"the n{i} will v{i}") for i in range(40)]
    rows += [(6000 + i, f"the v{i} will n{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.score for row in class_ngrams.score_texts(docs).collect()}
    assert all(found[5000 + i] > found[6000 + i] + 1 for i in range(40))
