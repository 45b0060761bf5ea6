"""Training-data operators against plain versions of what they compute, on small tables."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postguard.llm import byte_bpe, huffman, leaks, licences, quality, repeats, shards, simhash, suffixes, token_files, tool_calls, vectors
from postguard.llm.buckets import spanning_roots
from postguard.llm.components import components

from . import rows as made

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (101, 100)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_simhash_groups_are_those_of_all_pairs(spark):
    draw = random.Random(1)
    base = [" ".join(draw.choice("abcdefgh") * 3 for _ in range(300)) for _ in range(15)]
    rows = [(i, draw.choice(base) + " zz" * draw.randint(0, 3)) for i in range(200)]
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(made.docs(spark, rows)).collect())
    prints = np.array([simhash.fingerprint(t, 4) for _, t in sorted(rows)]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert [g[1] for g in got] == prints.view(np.int64).tolist()
    assert [g[2] for g in got] == spanning_roots(near).tolist()


def test_simhash_of_odd_rows(spark):
    got = simhash.near_duplicates(made.docs(spark, made.ODD)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (7, 7), (7, 7), (8, 7), (9, 7), (10, 10), (11, 10)]
    assert {r.fingerprint for r in got if r.doc_id in (7, 8, 9)} == {0}


def test_allowed_distance_is_shared_out_without_gaps():
    near = np.random.default_rng(0).random((4, 5, 1 << 16)).cumsum(axis=1)
    shares = simhash.allocate(near, np.random.default_rng(1).integers(0, 1 << 16, (50, 4)), 4)
    assert (shares.sum(axis=1) == 5).all() and (shares >= 0).all()


def test_suffixes_are_sorted():
    draw = random.Random(2)
    for _ in range(2000):
        text = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 30))]
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def without_repeats(rows):
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        found.append((doc_id, len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
    return found


@pytest.mark.parametrize("hot_runs", [4000, 1])
def test_repeats_are_cut_as_by_comparing_all_windows(spark, monkeypatch, hot_runs):
    settle = repeats.repeated_runs
    monkeypatch.setattr(repeats, "repeated_runs", lambda docs: settle(docs, hot_runs))
    rows = made.passages(3, 60)
    got = repeats.remove_repeats(made.docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == without_repeats(rows)


def test_only_windows_that_may_repeat_are_sorted():
    draw = random.Random(7)
    core = bytes(draw.choices(range(97, 123), k=100))
    spot = 31 << 25 | 50 << 18  # 31 windows from byte 0 on, with the anchor at byte 50
    runs = [(1, key, spot, c * 20 + core + c * 10) for key, c in enumerate([b"-", b"+", b"*"])]
    runs[2] = (1, 2, spot, runs[2][3][:45] + b"*" + runs[2][3][46:])  # shares no window
    kept = repeats._may_share(runs)
    assert [r[1] for r in kept] == [0, 1] and all(core in r[3] and len(r[3]) < 100 + repeats.STRIDE for r in kept)
    assert repeats.repeated_windows(kept).to_pylist() == [{"doc_key": 1, "spot": 20 << 32 | 1 << 25}]


def test_repeats_in_odd_rows(spark):
    rows = [*made.ODD, (10, "Ab " * 4000)]
    got = {(r.doc_id, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(made.docs(spark, rows)).collect()}
    assert got == {(None, 23, 0), (7, 0, 0), (8, 0, 0), (9, 3, 0), (10, 12000, 11997), (11, 12000, 12000)}
    texts = {r.doc_id: r.text for r in repeats.without_repeats(made.docs(spark, rows)).collect()}
    assert texts[7] is None and texts[11] == "" and len(texts[10]) == 3


def test_leaked_items_survive_changes_of_case_and_a_word(spark):
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    items = [(i, " ".join(word() for _ in range(80))) for i in range(20)] + [(50, "too short"), (51, None), (None, "x " * 30)]
    changed = items[2][1].split()
    changed[40] = "other"
    texts = [
        (1, "Intro. " + items[0][1].upper().replace(" ", ",  ") + " end"), (2, " ".join([word() for _ in range(90)] + changed)),
        (3, " ".join(items[3][1].split()[:40])), (4, " ".join(word() for _ in range(500))), (5, "too short"), *made.ODD,
    ]
    got = leaks.leaked_items(made.docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, round(r.similarity, 3)) for r in got} == {(1, 0, 1, 1.0), (2, 2, 90, round(71 / 81, 3)), (5, 50, 0, 1.0)}


def test_short_items_and_those_without_blanks_are_found(spark):
    items = [(1, "What is seven?"), (2, "日本の首都はどこですか"), (3, "?!"), (4, "gone")]
    texts = [(1, "so what is  SEVEN what is seven"), (2, "x。日本の首都はどこですか。y"), (3, "what is it, seven"), *made.ODD]
    got = leaks.leaked_items(made.docs(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.similarity) for r in got} == {(1, 1, 1, 1.0), (2, 2, 1, 1.0)}


def test_leaked_items_are_found_with_their_parts_exchanged(spark):
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(6))
    item = [word() for _ in range(80)]
    around = [word() for _ in range(60)]
    texts = [(1, " ".join(around + item[40:] + item[:40] + around)), (2, " ".join(item[30:] + item[:30])), (3, " ".join(item[40:] + around + item[:40]))]
    got = leaks.leaked_items(made.docs(spark, texts), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, round(r.similarity, 3)) for r in got} == {(1, 60, round(72 / 80, 3)), (2, 0, round(72 / 80, 3))}


def test_licences_in_another_layout(spark):
    mit = licences.LICENCE_TEXTS["MIT"][0]
    rows = [(1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(" ", "\n")), (2, "Text.\n  licenced under the  Apache Licence, v2.0\nMore."), (3, "No licence"), *made.ODD]
    got = licences.find_licences(made.docs(spark, rows), licences.known_licences(spark)).collect()
    assert {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in got} == {(1, "MIT", True, 0), (2, "Apache-2.0", False, 1)}


def test_whole_licences_are_named(spark):
    texts = {f.stem: f.read_text() for f in Path(licences.__file__).with_name("licence_files").glob("*.txt")}
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0-only"]
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2021, A. Person\nAll rights reserved.\n\n" + texts["BSD-3-Clause"].split("reserved.\n")[1].replace(
        "the University", "the copyright holder").replace("REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
    copies = [
        ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + licences.LICENCE_TEXTS["MIT"][0]), ("BSD-3-Clause", bsd),
        ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Person")), ("Apache-2.0", apache.split("   APPENDIX")[0]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA  02111-1307")),
        ("GPL-3.0-only", texts["GPL-3.0-only"].replace("https:", "http:")), *texts.items(),
    ]
    got = licences.find_licences(made.docs(spark, [(i, text) for i, (_, text) in enumerate(copies)]), licences.known_licences(spark)).where("whole_text").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, name) for i, (name, _) in enumerate(copies)]


def test_shards_are_even_and_moves_few(spark):
    sizes = np.random.default_rng(5).integers(1, 1000, 512)
    first = shards.rebalanced(np.arange(512) % 8, sizes, 8)
    grown = shards.rebalanced(first, sizes, 9)
    assert np.ptp(np.bincount(first, sizes, 8)) <= 2 and np.ptp(np.bincount(grown, sizes, 9)) <= 2
    assert (grown != first).mean() < 0.25


def test_places_in_shards_have_no_gaps(spark, scratch):
    records = shards.with_virtual_slot(made.docs(spark, [*made.passages(6, 50), *made.ODD]), 16).withColumn("size", shards.record_size(F.col("text")))
    slot_map, totals = shards.SlotMap(spark, f"{scratch}/map", 16), shards.slot_totals(records)
    version = slot_map.rebalance(slot_map.create(3), totals, 3)
    got = shards.place(records, slot_map, version, totals).toPandas()
    assert len(got) == 57 and all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])


@pytest.mark.parametrize(("rows", "ids"), [(1, 1), (5, 2), (300, 1), (60000, 50257)])
def test_huffman_round_trip(rows, ids):
    values = np.random.default_rng(7).zipf(1.2, rows).astype(np.int64) % ids
    codes = huffman.Codebook.of(huffman.code_lengths(np.bincount(values)))
    assert (codes.decode(*codes.encode(values), rows) == values).all()


def test_token_files_give_back_the_ids_in_order(spark, scratch):
    rows = [*made.passages(8, 30), (100, " two  blanks\n and  more"), (101, None), (102, "<|endoftext|> it's  ")]
    token_files.write_corpus(made.docs(spark, rows), TOKENIZER, f"{scratch}/tokens")
    got = token_files.read_corpus(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    plain.encode_special_tokens = True
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_joined_halves_encode_as_the_whole_text():
    encoding, draw = byte_bpe.encoder(RANKS), random.Random(9)
    assert isinstance(encoding, tiktoken.Encoding)
    for _ in range(1500):
        text = "".join(draw.choice(["a", "b'", "'s", " ", "  ", "\n", "é", "1", "　", "don't", "日本", " '"]) for _ in range(draw.randint(0, 50)))
        ids = byte_bpe.encode_text(encoding, text, leaf=3)
        assert ids.tolist() == encoding.encode_ordinary(text)
        assert byte_bpe.decode_ids(encoding, ids, leaf=2) == text.encode()


@pytest.mark.parametrize("blank", [" ", "\n", "\u3000"])
def test_very_long_white_space(blank, monkeypatch):
    encoding = byte_bpe.encoder(RANKS)
    texts = [f"a{blank * 300}b", blank * 300, f"{blank * 300}\n", f"a {blank * 300} 'b{blank * 200}"]
    whole = [encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "LONG_BLANKS", 100)
    monkeypatch.setattr(byte_bpe, "_BLANKS", byte_bpe.re.compile(r"\s{100,}"))
    assert [byte_bpe._ids(encoding, t) for t in texts] == whole
    assert [byte_bpe.encode_text(encoding, t, leaf=50).tolist() for t in texts] == whole
    monkeypatch.undo()
    text = f"word{blank * 2_000_000}word"
    assert byte_bpe.decode_ids(encoding, byte_bpe.encode_text(encoding, text)) == text.encode()


def test_bpe_of_odd_rows(spark):
    got = byte_bpe.decode(byte_bpe.encode(made.docs(spark, made.ODD), RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in got) == sorted((i or 0, (t or "").encode()) for i, t in made.ODD)


def test_vector_links_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(10)
    centres = draw.standard_normal((30, 16))
    points = [(i, (centres[i % 30] + 0.12 * draw.standard_normal(16)).tolist(), 0) for i in range(400)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [1.0, None], 1), (903, [float("nan")] * 16, 1), (904, points[0][1], 1), (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1)]
    got = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame(points + odd, "vec_id long, embedding array<double>, id int")).collect()}
    units = np.array([p[1] for p in [*points, odd[4]]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    found = [got[i].n_links for i in [*range(400), 904]]
    assert sum(found) >= 0.999 * near.sum() and all(a <= b for a, b in zip(found, near.sum(axis=1), strict=True))
    assert [got[i].component_id for i in range(400)] == spanning_roots(near)[:400].tolist()
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (900, 901, 902, 903)] == [(0, i, True) for i in (900, 901, 902, 903)]
    assert (got[906].component_id, got[906].kept) == (905, False)


def test_tool_calls_run_in_order_with_checked_arguments(spark):
    # Calls and results made up for this test.
    calls = [
        (1, "a", 1, "add", '{"y": 2, "x": 1}'), (1, "b", 3, "add", '{"x": {"$result": "a"}, "y": 1}'), (1, "c", 5, "add", '{"x": {"$result": "b"}}'),
        (1, "d", 7, "add", '{"x": {"$result": "e"}, "y": 1}'), (1, "e", 8, "add", '{"x": {"$result": "d"}, "y": 1}'),
        (2, "a", 1, "gone", "{}"), (2, "b", 1, "add", "{"), (2, "b", 4, "add", "{}"), (None, "b", 1, "add", "{}"),
    ]
    results = [(1, x, 9, "3") for x in "abcde"] + [(2, "a", 2, None), (2, "b", 2, "é"), (2, "z", 2, "?")]
    schema = {"add": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}}
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"), schema).collect()}
    assert {k: r.step for k, r in got.items() if k[0] == 1} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None}
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","result":"3","tool":"add"}'
    assert {k: r.problem for k, r in got.items()} == {
        (1, "a"): None, (1, "b"): None, (1, "c"): "arguments: y is missing", (1, "d"): "needs a result that never comes",
        (1, "e"): "needs a result that never comes", (2, "a"): "unknown tool", (2, "b"): "arguments: not JSON", (2, "z"): "result without a call"}


def test_arguments_are_checked_against_common_schemas():
    # Schemas and arguments made up for this test.
    wrong = lambda schema, value: tool_calls.problem({"x": value}, {"properties": {"x": schema}})
    assert wrong({"type": ["string", "null"]}, None) is None
    assert wrong({"type": ["string", "null"]}, 5) == "arguments.x: not of type string or null"
    assert wrong({"type": "word"}, 5) == "arguments.x: not of type word"
    assert wrong({"type": "integer", "minimum": 3}, 2) == "arguments.x: breaks minimum 3"
    assert wrong({"pattern": "^a"}, "ba") == "arguments.x: breaks pattern ^a"
    assert wrong({"anyOf": [{"type": "string"}, {"maximum": 3}]}, 5) == "arguments.x: fits none of anyOf"
    assert wrong({"$ref": "#/other", "title": "x"}, 5) == "arguments.x: can't check $ref"
    assert wrong({"additionalProperties": {"type": "string"}}, {"a": 5}) == "arguments.x.a: not of type string"
    deep = "[" * 100_000 + "]" * 100_000
    assert tool_calls._exchange("t", f'{{"x": {deep}}}', None, "a", {"t": {}})[0] == "arguments: nested too deeply"


def test_placed_records_keep_their_columns(spark, scratch):
    rows = spark.createDataFrame([(i, 10, "a", "b", "c") for i in range(50)], "doc_id long, size long, start string, inside string, shard string")
    rows = shards.with_virtual_slot(rows)
    totals, slots = shards.slot_totals(rows), shards.SlotMap(spark, f"{scratch}/map")
    got = shards.place(rows, slots, slots.create(3), totals).collect()
    assert {(r.start, r.inside) for r in got} == {("a", "b")} and {r.shard for r in got} == {0, 1, 2}
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got))) for s in range(3))


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "quality as label")
    model = quality.fit(docs, labels.where("doc_id % 3 != 1"), sample_rows=300)
    got = quality.score(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").toPandas()
    right = (got["score"] >= 0.5) == (got["label"] == 1)
    assert right[got["label"] == 1].mean() > 0.97 and right[got["label"] == 0].mean() > 0.9
    assert all(0 <= r.score <= 1 for r in quality.score(made.docs(spark, made.ODD), model).collect())


def test_empty_tables(spark):
    none, labels = made.docs(spark, []), spark.createDataFrame([], "doc_id long, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    model = quality.fit(none, labels)
    assert model.score("text") == 0.5
    for result in (
        simhash.near_duplicates(none), repeats.remove_repeats(none), repeats.without_repeats(none), leaks.leaked_items(none, items),
        licences.find_licences(none, licences.known_licences(spark)), byte_bpe.encode(none, RANKS), quality.score(none, model),
        vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("room", [0, 1000])
def test_words_are_encoded_as_in_their_texts(monkeypatch, room):
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", room)
    monkeypatch.setattr(token_files, "WORDS", 3)
    encoder, texts = token_files.WordEncoder(TOKENIZER), [  # made up for the test
        "", " ", "One  two, three. four", "it's 1,000 caf\u00e9s\u00a0 or\n so", "two three\n\nfour  ", " \u0120one \u0120 two", "\t one,, ,", "<|endoftext|> two"]
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    expected = [np.array([*whole.encode(t, add_special_tokens=False).ids, 7], "<u4").tobytes() for t in texts]
    assert encoder.encode(texts, 7) == expected
    assert encoder.encode(texts[::-1], 7) == expected[::-1]


def test_words_of_letters_are_not_searched_for_cuts(monkeypatch):
    encoder, searched = token_files.WordEncoder(TOKENIZER), []
    ids = encoder._ids

    def record(texts, tokenizer=encoder.tokenizer):
        if tokenizer is encoder.tokenizer:
            searched.extend(texts)
        return ids(texts, tokenizer)

    monkeypatch.setattr(encoder, "_ids", record)
    encoder.encode(["first word word, other-word"], 0)
    assert searched == ["first", " other-word"]


def test_signs_beside_words_make_no_new_words():
    encoder = token_files.WordEncoder(TOKENIZER)
    encoder.encode(["a word\nword"], 0)
    known = set(encoder.known)
    encoder.encode(["a word; word!\nword\nword? word"], 0)
    assert set(encoder.known) == known


def test_texts_are_cut_only_where_the_tokenizer_cuts():
    draw, signs = random.Random(6), [  # made up for the test
        *"   \n\n\t\r\x1c\x85\xa0\u2003\u3000\u200b'-.,!_s t9\u00b2\u0663A\u00e9\u00d7\u0250\u03a9\u0416\u4e2d\u0301\U0001f600", "'re", "'ll", "<|endoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(5000)]
    whole = Tokenizer.from_file(TOKENIZER)
    whole.encode_special_tokens = True
    expected = [np.array([*e.ids, 7], "<u4").tobytes() for e in whole.encode_batch_fast(texts, add_special_tokens=False)]
    assert token_files.WordEncoder(TOKENIZER).encode(texts, 7) == expected


def test_token_files_of_an_empty_table(spark, scratch):
    token_files.write_corpus(made.docs(spark, []), TOKENIZER, f"{scratch}/tokens")
    assert token_files.read_corpus(spark, f"{scratch}/tokens").count() == 0
