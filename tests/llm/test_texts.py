"""Chat formatting, archives, page text and fingerprints: exact round trips, held-out
pages and made-up odd rows."""

from __future__ import annotations

import base64
import hashlib
import random
import time

from ledgerlake.llm import chat, fingerprints, page_text, web_archives


def test_conversations_read_back(spark):
    # Made-up turns that consist of pieces of control strings.
    rng = random.Random(1)
    bits = ["<", "[", "/", "\\", "s>", "INST]", "SYS>>", "</s>", "[INST]", "<|im_end|>", "<|im_sep|>", "<|im_next|>", "é", "\n", "a"]
    rows = [(rng.choice([None, *range(40)]), rng.choice([None, 0, 1, 2, 3]), rng.choice(["user", "assistant", None, "</s>"]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(9)))])) for _ in range(400)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    learned = {r.conv_id: r[1] for r in formatted.select("conv_id", chat.learned_text(formatted["segments"])).collect()}
    want = {}
    for conv, turn, role, text in rows:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for r in chat.read_turns(formatted).collect():
        turns = sorted(want.pop(r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [t[2:] for t in turns]
        assert learned[r.conv_id] == "".join(t[3] for t in turns if t[2] == "assistant")
    assert not want


def test_archives_read_back(spark, tmp_path):
    # A made-up page that looks like a record itself.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(4, "http://a/é\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (7, "u", None), (9, "u", ""), (5, "u", fake), (6, "u", "x" * 70000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    web_archives.write_archives(web_archives.archive_records(table), path)
    records = web_archives.read_archives(spark, path)
    got = {int(r.record_id[10:-1]): r for r in records.collect()}
    assert {i: r.record_type for i, r in got.items()} == {
        2: "response", 4: "revisit", 7: "response", 9: "revisit", 5: "response", 6: "response"}
    assert (got[4].refers_to, got[9].refers_to) == ("<urn:page:2>", "<urn:page:7>")
    for i, _, html in pages:
        data = (html or "").encode()
        assert got[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert int(got[i].payload_length) == len(data) and (got[i].record_type == "revisit" or bytes(got[i].payload) == data)
    revisits = records.where("record_type = 'revisit'")
    assert revisits.count() == 2 and "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()
    assert {r.payload for r in web_archives.read_archives(spark, path, payload=False).collect()} == {None}


def test_page_blocks_are_labelled(spark):
    model, rng = page_text.fitted_labeller(), random.Random(77)
    right = total = 0
    for _ in range(200):
        found = page_text.blocks(page_text.composed_page(rng))
        x, mask = page_text.padded([page_text.block_vectors([(t[2:] or "-", p, a) for t, p, a in found])])
        kept = model.scores(x, mask)[0] > 0
        right += sum(k == t.startswith("x") for k, (t, _, _) in zip(kept, found))
        total += len(found)
    assert right / total > 0.95
    page = ('<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; b</h1><p>Some  <b>bold</b>ness.<script>"</p>"</script>'
            '</p></article><div class="comments"><p>First!</p></div><footer>Made up</footer>')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", " ")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(rows).collect()} == {
        1: ("A & b Some boldness.", 20), 2: ("", 0), 3: ("", 0)}


def test_malformed_pages_take_linear_time():
    # Markup that is broken on purpose, a megabyte or more of each kind.
    pages = {"<div>" * 200_000 + "end": ["end"], "<div>" * 100_000 + "</p>" * 100_000 + "end": ["end"],
             "<p>text" + "<!-- " + "<a " * 300_000: ["text"], "<a b" * 250_000 + "'>end": ["end"],
             "<p title='it's'>one</p><p>two": ["one", "two"]}
    began = time.process_time()
    for page, wanted in pages.items():
        assert [text for text, _, _ in page_text.blocks(page)] == wanted
    assert [text for text, _, _ in page_text.blocks("<a " * 300_000)] == [("<a " * 300_000).strip()]
    assert time.process_time() - began < 60


def test_fingerprints_tell_edits_from_others():
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400))
    texts = [text() for _ in range(30)]
    for a, b in zip(texts, texts[1:]):
        edited = a[: len(a) * 3 // 4] + b[: len(a) // 4]
        assert fingerprints.compare(fingerprints.digest(a), fingerprints.digest(edited)) > 0.5
        assert fingerprints.compare(fingerprints.digest(a), fingerprints.digest(b)) < 0.2
    odd = [None, "", "a", "aaaa" * 500, "é"]
    assert [fingerprints.digest(t) == fingerprints.digest(t) for t in odd] == [True] * 5
    assert fingerprints.compare("", fingerprints.digest("a")) == 0 and fingerprints.compare("", "") == 1
