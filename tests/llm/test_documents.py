"""The operators on documents against plain versions of the same rules, over small rows
made up for the tests, odd ones among them."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from ledgerlake.llm import decontamination, language, near_duplicates, packing, repeated_passages, token_counts

SCHEMA = "doc_id long, text string, kept string, keys string"


def _word(rng):
    return "".join(rng.choices("abcdeéß", k=rng.randint(1, 6)))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies and shared passages; null, blank and long ones."""
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "A", "one two", "x" * 3000, "é" * 200, "é" * 90]
    passage = " ".join(_word(rng) for _ in range(40))
    for _ in range(60):
        texts.append(" ".join(_word(rng) for _ in range(rng.choice([5, 60, 300]))))
    for _ in range(60):
        words = rng.choice(texts[9:69]).split(" ")
        for _ in range(rng.choice([0, 1, 3, 12])):
            words[rng.randrange(len(words))] = _word(rng)
        texts.append(" ".join(words) + rng.choice(["", "", passage]))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The further columns have names that the operators use themselves.
    return spark.createDataFrame([(i, t, "mine", None) for i, t in rows], SCHEMA)


def _components(sets, percent):
    """Smallest id that links lead to, from all pairs."""
    top = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(top[i], top[j])
            changed |= top[i] != low or top[j] != low
            top[i] = top[j] = low
    return top


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_all_pairs(documents, rows, block):
    near = near_duplicates.Similarity(words=3, percent=85, block=block)
    sets = {}
    for i, text in rows:
        words = [w.lower() if w.isascii() else w for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))}
    want = _components(sets, 85)
    got = near_duplicates.near_duplicates(documents, near).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(set(want.values())) < len(want)


def test_documents_that_meet_through_others_only_are_not_one_group(spark):
    # Every document meets the next one, so all are connected, but none meets more than two.
    met = spark.range(1, 41).selectExpr("explode(array(id, id + 1)) AS doc_id", "id AS band", "id AS first")
    texts = spark.range(1, 42).selectExpr("id AS doc_id", "'a b c d' AS text")
    members = near_duplicates._candidates(texts, met, near_duplicates.Similarity())
    assert members.count() == 41
    assert max(row["count"] for row in members.groupBy("group").count().collect()) <= 2



@pytest.mark.parametrize("crowd, group_bytes", [(repeated_passages.CROWD, 32 << 20), (3, 32 << 20), (0, 500), (3, 500)])
def test_repeated_passages_equal_search(documents, rows, crowd, group_bytes, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_BYTES", group_bytes)
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        grams = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, gram in enumerate(grams):
            if gram in seen:
                gone[k : k + 50] = True
        seen.update(grams)
        want[i] = bytes(b for b, g in zip(data, gone) if not g), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum())
    got = repeated_passages.remove_repeated(documents, crowd=crowd).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in got} == want
    assert sum(w[1] for w in want.values()) > 0
    more = documents.withColumn("spans", F.lit("own"))
    whole = repeated_passages.remove_repeated(more, whole_characters=True, crowd=crowd).collect()
    assert all(bytes(r.kept).decode() is not None and r.spans == "own" for r in whole)
    assert {r.doc_id: r.text for r in whole} == dict(rows)


def test_passage_repeated_inside_a_document_goes_everywhere(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    for _ in range(3):
        passage, ends = text(70), [text(30) for _ in range(4)]
        # The long part with both ends stands twice in the later document, so its runs do too.
        twice = ends[0] + passage + ends[1]
        rows = [(1, ends[2] + passage + ends[3]), (2, twice + text(90) + twice)]
        got = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: (r.n_removed, r.n_spans) for r in got} == {1: (0, 0), 2: (140, 2)}


def test_benchmark_phrases_equal_search(spark, documents, rows):
    texts = [t for _, t in rows if t]
    items = [(k, t[10:150]) for k, t in enumerate(texts[::9])] + [(90, None), (91, "..."), (92, "One, TWO"), (None, "zz zz"), (92, "One, TWO")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: [w.lower() if w.isascii() else w for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    want = {}
    for i, text in rows:
        own, hits, found = split(text), set(), set()
        for item, phrase in items:
            words = split(phrase)
            n = min(10, len(words))
            windows = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
            for k in range(len(own) - n + 1) if words else ():
                if tuple(own[k : k + n]) in windows:
                    hits.update(range(k + 1, k + n + 1))
                    found |= {str(item)} - {"None"}
        want[i] = len(own), sorted(hits), sorted(found)
    got = decontamination.phrase_matches(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hits), r.item_ids) for r in got} == want
    near = decontamination.proximity_matches(documents, benchmark, terms=2, span=5).collect()
    assert {r.doc_id for r in near if r.item_id == "92"} == {i for i, t in rows if t == "one two"}


def test_packing_loses_no_token(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents, path, length=64, block_tokens=2000).orderBy("doc_id", "start").collect()
    tokens, places = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.token_ids, "<u4").tolist()
        assert p.start == len(tokens.setdefault(p.doc_id, [])) and p.length == len(ids)
        tokens[p.doc_id] += ids
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert tokens == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    for own in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] in (1, 2, 4, 8, 16, 32, 64)


def test_token_counts_equal_library(documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows}
    counter = token_counts.TokenCounter(path)
    for text in ["a  <|endoftext|>  b", "<|endoftext|>" * 2, "it's 12 \n\n x 　 y\x1c z", "🙂 ǅ́"]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_frequent_pieces_come_from_all_texts(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_counts, "FREQUENT", 2)
    texts = spark.createDataFrame([(i, f"the{i} the and the and or") for i in range(4000)], "doc_id long, text string")
    assert token_counts._frequent_lengths(texts, path) == {" the": 1, " and": 1}


def test_language_is_learned_and_letterless_texts_have_none(spark):
    # Invented sentences; two words of each language are enough to tell them apart.
    rng, words = random.Random(2), {"en": "the of and with that", "de": "der und nicht eine für", "fr": "les dans pour une été"}
    rows = [(i, " ".join(rng.choices(words[k].split(), k=30)), k) for i, k in enumerate(list(words) * 30)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(labelled.where("doc_id < 60"))
    got = language.identify(labelled.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identify(odd, model).collect()} == {"und"}
    assert language.fit(labelled.where("doc_id < 0")) is None
    assert {r.lang_pred for r in language.identify(labelled, None).collect()} == {"und"}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert packing.pack_documents(none, path).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.phrase_matches(none, benchmark).count() == 0
    assert decontamination.phrase_matches(documents, benchmark).where("size(hits) > 0").count() == 0


def test_cached_words_have_the_library_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encode, rng = Tokenizer.from_file(path), packing.WordEncoder(path), random.Random(8)
    parts = [*"aZéÉßÿİıŞσΣς.,'!-5日ñ", "ALİ.", "İ,", "é.", "̇", "Ǆ.", "ﬁ,", " ", " ", " ", "\n", " ", "<|endoftext|>", "don't", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(4000)]
    for text, ids in zip(texts, encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
