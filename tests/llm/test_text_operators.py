"""The text operators against brute force, round trips and known answers, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from docketlink.llm import fingerprints, main_text, mixture, near_dedup, packing, quality_rules, repeats, shards, token_files, tokens, toxicity
from docketlink.llm.hashing import mix, shingles, word_hashes
from docketlink.llm.tokens import Encoder, load_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, slice int, key long"


def words(n: int, seed: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base, near = words(300, 1), words(300, 1).split(" ")
    near[150] = "changed"
    odd = {10: None, 11: "", 12: " \n\t ", 13: "one", 14: "x" * 450, 15: "é" * 150, 16: "a b c a b c\na b c\n\na b c", 17: words(9000, 5)}
    return {1: base, 2: base, 3: " ".join(near), 4: words(200, 2), 5: words(60, 3) + "\n" + base[100:900], 6: words(80, 4)} | odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows, with extra columns that carry names the operators use inside."""
    rows = [(i, t, "en", [None, "a", "b"][i % 3], None if t is None else len(t), 7, 7, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, texts):
    for row in quality_rules.quality_report(docs).collect():
        found = WORD.findall(texts[row.doc_id] or "")
        windows = Counter(zip(found, found[1:], found[2:], strict=False))
        covered = {i + j for i in range(len(found) - 2) for j in range(3) if windows[tuple(found[i : i + 3])] > 1}
        lines = [x for x in (texts[row.doc_id] or "").split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)),
        )
        assert row.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))


def test_quality_rules_run_without_python(docs):
    plan = quality_rules.quality_report(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange hash" not in plan


def test_ordinary_text_is_kept_in_any_language(spark):
    """Shuffled sentences made up for the test; a text of no known language in Latin letters still goes."""
    plain = {
        "ru": "Вчера вечером мы долго гуляли вдоль реки и говорили о новой книге, которую {} написал для детей.",
        "zh": "昨天 晚上 我们 沿着 河边 散步 谈论 那本 新书 {} 孩子 喜欢 故事",
        "pt": "Ontem à noite fomos a pé até o rio e falamos da casa que {} não quis vender em maio.",
        "none": "Grwx plont vrask timbo quell drast fnorp glimt wozz krend {} blarf snock twim pragg",
    }
    mixed = lambda text, seed: " ".join(random.Random(seed).sample(text.split(" "), text.count(" ") + 1)).format(words(2, seed))
    rows = [(lang, " ".join(mixed(text, i) for i in range(9))) for lang, text in plain.items()]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert {r.lang for r in quality_rules.keep_good(docs).collect()} == {"ru", "zh", "pt"}


def test_shards_are_gapless_and_grow_into_the_new_one(docs):
    rows = shards.shard_documents(docs, 4).toPandas()
    assert all(sorted(part) == list(range(len(part))) for _, part in rows.groupby("shard").slot)
    keys = np.arange(20_000, dtype=np.int64) * 7919
    old, new = shards.jump_hash(keys, 40), shards.jump_hash(keys, 41)
    assert ((old == new) | (new == 40)).all() and 300 < (new == 40).sum() < 700
    assert np.bincount(old, minlength=40).min() > 350


def test_mix_meets_its_targets(docs):
    rows = mixture.mix_documents(docs).toPandas()
    by_source = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((by_source.taken - by_source.target).abs() <= 64).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    assert by_source.target.sum() == pytest.approx(1.5 * by_source["size"].sum())
    again = mixture.mix_documents(docs).toPandas()
    assert rows.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    kept = mixture.take_mix(docs)
    assert kept.columns == docs.columns
    words_of = Counter()
    for r in kept.collect():
        words_of[r.source] += len(WORD.findall(r.text))
    for source, group in rows.groupby("source", dropna=False):
        source = None if source != source else source
        assert abs(words_of[source] - group.target.iloc[0]) <= 64 + group["size"].max() / 2
    assert {(r.doc_id, r.text) for r in kept.collect()} <= {(r.doc_id, r.text) for r in docs.collect()}


def test_small_sources_meet_their_targets_beside_large_ones(spark, monkeypatch):
    """With as many slices as a large corpus has, each document of a small source is alone in its slice."""
    monkeypatch.setattr(mixture, "slice_count", lambda rows: 5000)
    rows = [(i, words(10, i), "a") for i in range(64)] + [(i, words(1000, i), "b") for i in range(100, 120)]
    found = mixture.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by_source = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert by_source.target["a"] == 1280 and ((by_source.taken - by_source.target).abs() <= 64).all()


def test_highest_quotients_win(spark):
    votes = {"a": 53.1, "b": 24.3, "c": 22.7, "d": 0.0}
    parties = spark.createDataFrame(list(votes.items()), "party string, votes double")

    for seats in (1, 2, 7, 50):
        got = {r.party: r.won for r in mixture.apportion(parties, [], "party", "votes", F.lit(seats), "won").collect()}
        best = sorted(((v / (2 * s + 1), p) for p, v in votes.items() for s in range(seats)), reverse=True)[:seats]
        assert got == {p: sum(x[1] == p for x in best) for p in votes}


def test_near_duplicates(docs, texts):
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert set(found) == set(texts)
    assert found[1] == found[2] == found[3] == 1 and found[11] == found[12]
    assert len({found[i] for i in (1, 4, 5, 6, 10, 11, 13, 14, 15, 16, 17)}) == 11
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == set(texts) - {2, 3, 12}


def test_comparing_a_large_block_takes_little_memory_beside_its_texts():
    texts = [words(400, seed) for seed in range(1500)]
    texts[-1] = texts[0]
    block = pd.DataFrame({"doc_id": range(1500), "class_id": range(1500), "asker": False, "text": texts})
    block["signature"] = [seed.to_bytes(2, "big") * 60 for seed in range(1500)]
    block.loc[1499, ["asker", "signature"]] = [True, block["signature"][0]]
    tracemalloc.start()
    links = near_dedup._link(0.7, 0.8)(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links.values.tolist() == [[0, 1499]]
    assert peak < 25 * sum(map(len, texts))


def test_signatures_agree_as_often_as_texts_are_similar():
    a = Counter({f"w{i}": 1 + i % 4 for i in range(400)})
    b = Counter({f"w{i}": 1 + i % 3 for i in range(80, 480)})
    named = lambda c: (np.array([zlib.crc32(k.encode()) for k in c], dtype=np.uint64), np.array(list(c.values())))
    parts = [named(a), named(b)]
    text = np.repeat([0, 1], [len(parts[0][0]), len(parts[1][0])])
    found = near_dedup.dart_signatures(text, np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), 2, 4000)
    exact = sum((a & b).values()) / sum((a | b).values())
    assert (found[0] == found[1]).mean() == pytest.approx(exact, abs=0.04)


def test_edited_copies(docs, texts):
    ids = sorted(texts, reverse=True)
    for row in fingerprints.compare_edits(docs, 3).collect():
        text, after = texts[row.doc_id] or "", texts[ids[(ids.index(row.doc_id) + 1) % len(ids)]] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if row.n_chars > 1000 and row.doc_id not in (2, 3):
            assert row.near_edited > 0.3 + row.near_next


def test_fingerprints_hold_the_majority_of_each_bit_in_little_memory():
    texts = [None, "", " ", "one", "a b a b a b a b a b a b", *(words(4000, i) for i in range(40)), ""]
    terms, bounds = shingles(*word_hashes(texts))
    bits = np.hstack([np.unpackbits(mix(terms, salt).view(np.uint8).reshape(-1, 8), axis=1) for salt in (1, 2)])
    wanted = [np.packbits(bits[a:b].sum(axis=0) * 2 > b - a) for a, b in zip(bounds, bounds[1:])]
    tracemalloc.start()
    found = fingerprints.simhash(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == np.array(wanted)).all() and not found[:3].any()
    assert peak < 500 * len(terms)


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(128) for _ in range(20)]
    prints = {b ^ sum(1 << p for p in rng.sample(range(128), n)) for b in base for n in range(5)}
    rows = spark.createDataFrame([(f"{p:032x}",) for p in prints] * 2, "fingerprint string")
    found = {(r.left, r.right, r.distance) for r in fingerprints.near_fingerprints(rows, 3).collect()}
    pairs = ((f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in prints for b in prints)
    assert found == {x for x in pairs if x[0] < x[1] and x[2] <= 3}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 9001, dtype=np.uint64).astype("<u4")
    file = token_files.TokenFile(token_files.to_file([5, 6, 7], [ids[:10].tobytes(), b"", ids[10:].tobytes()], bits))
    assert (file.document(0) == ids[:10]).all() and not len(file.document(1)) and (file.document(2) == ids[10:]).all()
    assert (file.ids(4090, 4200) == ids[4090:4200]).all()


def test_token_files_and_packing(spark, docs, texts, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    token_files.write_token_files(docs, f"file://{scratch_dir}/tokens", path, 2, 50257, file_ids=1000)
    start = 0
    for row in token_files.read_token_files(spark, f"file://{scratch_dir}/tokens").orderBy("doc_id").collect():
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids[row.doc_id]
        start += len(ids[row.doc_id])

    rows = packing.pack_documents(docs, path, end_id=2, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 512) + 1
    for r in rows.itertuples():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())


def test_planning_long_sequences_takes_little_memory():
    lengths = np.random.default_rng(3).integers(1, 4097, 2000)
    histogram = np.bincount(lengths, minlength=4097)
    tracemalloc.start()
    rows = packing.plan_packing(histogram, 4096)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.bincount(rows[:, 0], weights=rows[:, 2], minlength=4097) == histogram).all()
    assert peak < 60_000_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_keeps_used_words_in_bounded_memory(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain, rng = Encoder(path, known_words=200), load_tokenizer(path), random.Random(8)
    parts = [*"  \n\t\r\x1c\xa0aB1½,.-_'!", "Straße", "İ", "Σ", "e\u0301", "\u0301", "'re", "$$$", "中文", "<|endoftext|>", " the", " word"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    for i in range(50):
        encoder.ids(f"quite often {words(40, i)}")
        assert len(encoder._known) + len(encoder._known.older) <= 200 + 2 * 41
        assert "often" in encoder._known
    encoder.ids("a " + "x" * 5000)
    assert max(map(len, encoder._known), default=0) <= 64


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("together", [1, 500, 8_000_000])
def test_encoder_shares_words_among_texts(monkeypatch, name, together):
    monkeypatch.setattr(tokens, "LETTERS_TOGETHER", together)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, rng = load_tokenizer(path), random.Random(9)
    parts = [*" \n,.'!", ", ", "...", "\n\n", "   ", "\u3000\u3000", "word", "Word", "İ", "don't", "é", "e\u0301", "½", "7", "中文"]
    texts = [None, "", " ", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(2000)), None]
    found = [np.frombuffer(x, "<u4").tolist() for x in Encoder(path).many(texts)]
    assert found == [plain.encode(x or "", add_special_tokens=False).ids for x in texts]

    encoder = Encoder(path)
    assert len(list(encoder.many(["a word, (word) word; word... word"] * 50))) == 50
    assert {x for x in encoder._known if x.startswith("word")} == {"word"}


def test_toxicity_on_held_out_rows(spark):
    insults = ["grumbix", "zortle", "fnordly"]
    rows = []
    for i in range(900):
        text = words(120, i).split(" ")
        if i % 3 == 0:
            text[7::40] = random.Random(i).choices(insults, k=len(text[7::40]))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table, table.where("doc_id < 600")).collect()}
    right = sum((scores[i] >= 0.3) == bool(y) for i, _, y in rows[600:])
    assert right >= 285 and len(scores) == 902 and scores[1000] == scores[1001] < 0.3


def test_each_beginning_of_a_word_keeps_its_own_counts(spark):
    """All log ratios follow from the counts of exactly the beginnings that the texts hold."""
    # An insult made up for the test.
    insult = " grumbix" * 40
    texts = [(words(15_000, i, "abcdefghijklmnopqrstuvwxyz") + insult * (i % 3 == 2), i % 3 - 1) for i in range(6)]
    counts = toxicity.count_spellings(spark.createDataFrame(texts, "text string, toxic int").repartition(3)).toPandas()
    own = {c: Counter() for c in (-1, 0, 1)}
    for text, toxic in texts:
        for c, found in ((-1, set(text.split(" "))), (toxic, text.split(" ") if toxic >= 0 else [])):
            own[c].update(w[:n] for x in found for w in [x + "$"] for n in range(len(w) + 1))
    assert len(counts) == len(own[-1]) and counts.spread.sum() == own[-1].total() and counts.toxic.sum() == own[1].total()

    below = {c: Counter() for c in (0, 1)}
    for c in below:
        for start, n in own[c].items():
            below[c][start[:-1]] += min(n, toxicity.DISCOUNT) if start else 0

    def chance(c: int, start: str) -> float:
        shared, before = own[-1][start] / own[-1][start[:-1]], start[:-1]
        return (max(own[c][start] - toxicity.DISCOUNT, 0) + below[c][before] * shared) / own[c][before] if own[c][before] else shared

    score = toxicity._Scorer(*toxicity.clear_spellings(counts[counts.toxic + counts.ordinary > 0]))
    some = [*texts[0][0].split(" ")[:2000], *texts[2][0].split(" ")[-2000:], "grumbixes"]
    own[-1].update({"grumbixe": 1, "grumbixes": 1, "grumbixes$": 1})
    wanted = [sum(np.log(chance(1, w[:n]) / chance(0, w[:n])) for n in range(1, len(w) + 1)) for w in (x + "$" for x in some)]
    assert max(wanted) > toxicity.CLEAR
    assert [score(x)[0] for x in some] == pytest.approx([max(x - toxicity.CLEAR, 0) for x in wanted], abs=1e-6)


def test_repeats_are_removed_byte_by_byte(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[i : i + 200] for b in data.values() for i in range(len(b) - 199))
    for row in repeats.remove_repeats(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), dtype=bool)
        for i in range(len(own) - 199):
            if seen[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()
        assert len(row.removed) == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
    assert repeats.without_repeats(docs).columns == docs.columns


@pytest.mark.parametrize("block", [1, 16])
def test_texts_split_together_as_each_alone(block):
    texts = [words(90, 1).encode(), b"", b"short", words(33, 2).encode(), words(400, 3).encode()]
    text, place, first, last, name, _ = repeats.samples(texts)
    ranges = pd.DataFrame({"text": text, "key": text + 70, "place": place, "first": first, "last": last, "name": name})
    together = repeats.blocks(texts, ranges, block)
    alone = [repeats.blocks([t], ranges[text == i].assign(text=0), block) for i, t in enumerate(texts)]
    rows = lambda found: sorted(found.itertuples(index=False, name=None))
    assert rows(together) == rows(pd.concat(alone))
    starts = {(r.key - 70, i) for r in together.itertuples() for i in range(r.first, r.last + 1)}
    assert starts == {(i, start) for i, t in enumerate(texts) for start in range(len(t) - 199)}


def test_overlapping_and_touching_spans_are_joined():
    start, stop = np.array([50, 0, 10, 90, 12]), np.array([60, 20, 50, 95, 15])
    assert repeats.merged_spans(start, stop) == [(0, 60), (90, 95)]


def test_repeats_among_odd_rows(spark):
    """A row that is there twice, a text under two ids, one without an id, and texts that are null, empty or short."""
    one, two, three = words(60, 1), words(60, 2), words(60, 3)
    rows = [(1, one), (1, one), (2, two), (3, f"{three} {two}"), (None, three), (4, None), (4, ""), (5, "short")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((str(r.doc_id), r.n_bytes, bytes(r.kept), len(r.removed)) for r in found)
    left = {one: b"", two: b"", three: b"", f"{three} {two}": b" "}
    spans = {f"{three} {two}": 2, one: 1, two: 1, three: 1}
    assert kept == sorted((str(i), len(t or ""), left.get(t, (t or "").encode()), spans.get(t, 0)) for i, t in rows)


def _python_steps(plan) -> tuple[int, int]:
    """Python steps in the stage that ``plan`` ends, and the most in any stage below it."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _python_steps(plan.initialPlan())
    below = [_python_steps(plan.children().apply(i)) for i in range(plan.children().size())]
    here = sum(n for n, _ in below) + bool(re.search("Python|Pandas|Arrow", plan.nodeName()))
    return 0 if "Exchange" in plan.nodeName() else here, max([here, *(most for _, most in below)])


def test_a_task_that_removes_repeats_holds_one_python_worker(docs):
    for found in (repeats.remove_repeats(docs), repeats.without_repeats(docs)):
        assert _python_steps(found._jdf.queryExecution().executedPlan())[1] == 1


def test_templates_fall_away_and_slots_stay():
    page = "<body><div>Home | About us</div><div><p>%s &amp; co<br>%s</p><p>more  %s</div><div class='comments'>hi</div><div>All rights"
    assert main_text.extract_group([page % (i, i, i) for i in "abcd"]) == [f"{i} & co {i}\nmore {i}" for i in "abcd"]
    article = "<nav>menu</nav><article><h1>T</h1><p><b>one<br><p>two<script>var p='</p>'</script></article><footer>f"
    assert main_text.extract_group([article, None, ""]) == ["T\none\ntwo", "", ""]


@pytest.mark.parametrize("frame", ["<article>%s</article>", "<div>%s</div>"])
def test_versions_of_one_article_keep_what_they_share(frame):
    """Three versions that differ in a few words of one paragraph, with and without a marked article."""
    shared = [words(40, 1), words(40, 2)]
    edited = words(40, 3).split(" ")
    versions = ["\n".join([*shared, " ".join([*edited[:20], str(i), *edited[21:]])]) for i in range(3)]
    page = lambda text: "<nav>menu</nav>" + frame % "".join(f"<p>{x}</p>" for x in text.split("\n"))
    assert main_text.extract_group([page(x) for x in versions]) == versions
    others = [words(50, i) for i in (7, 8)]
    assert main_text.extract_group([page(x) for x in versions + others]) == versions + others


def test_text_inside_an_article_stays():
    """Class names that only contain a telling word, and articles embedded in a longer main text."""
    page = '<main><h1>T</h1><p>%s</p><div class="market share">up</div><div class="share-buttons">post</div><article>%s</article></main>'
    assert main_text.extract_group([page % (words(30, 1), "quoted")]) == [f"T\n{words(30, 1)}\nup\nquoted"]
    assert main_text.extract_group(["<main><p>teaser</p><article>%s</article></main>" % words(30, 1)]) == [words(30, 1)]


def test_each_layout_has_its_own_template():
    """Empty pages and pages of another layout in front; no page marks its article."""
    one = "<div><header>Site</header></div><div>Home | About</div><section><p>%s</p></section>"
    two = "<table><tr><td>Start | Contact</td><td>%s</td></tr></table><ul><li>Imprint</li></ul>"
    texts = [words(30, i) for i in range(8)]
    pages = [None, "", *((one, two)[i % 2] % text for i, text in enumerate(texts))]
    assert main_text.extract_group(pages) == ["", "", *texts]


def test_long_sibling_lists_are_aligned_to_their_ends():
    """The menu starts after different numbers of paragraphs, far more than are compared exactly."""
    menu = "".join(f"<p>menu {i}</p>" for i in range(30))
    texts = [[words(6, 1000 * k + i) for i in range(150 + 70 * k)] for k in range(4)]
    pages = ["<div>" + "".join(f"<p>{x}</p>" for x in text) + menu + "</div>" for text in texts]
    assert main_text.extract_group(pages) == ["\n".join(text) for text in texts]


def test_deep_and_unclosed_pages():
    deep = "<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after</article><div>outside</div>"
    assert main_text.extract_group([deep] * 3) == ["deep\nafter"] * 3
    assert main_text.extract_group(["<div><b>x" * 20_000])[0].split("\n") == ["x"] * 20_000


def test_pages_keep_their_rows(spark):
    rows = [(1, "https://a.example/x", "<p>hello"), (2, None, None), (3, "no url", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "hello", 2: "", 3: ""}


def test_empty_tables(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality_rules.quality_report(empty).isEmpty()
    assert shards.shard_documents(empty).isEmpty()
    assert mixture.mix_documents(empty).isEmpty()
    assert near_dedup.near_duplicates(empty).isEmpty()
    assert fingerprints.compare_edits(empty).isEmpty()
    assert packing.pack_documents(empty, path).isEmpty()
    assert repeats.remove_repeats(empty).isEmpty()
    assert toxicity.score_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")).isEmpty()


def _similar(one: Counter, two: Counter) -> bool:
    shared = sum((one & two).values())
    return shared >= 0.8 * (sum(one.values()) + sum(two.values()) - shared)


@pytest.mark.parametrize("askers, members", [(500, 4000), (3, 5)])
def test_near_duplicate_classes_equal_comparing_all_pairs(spark, monkeypatch, askers, members):
    monkeypatch.setattr(near_dedup, "BLOCK_ASKERS", askers)
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", members)
    rng = random.Random(11)
    texts = []
    for family in range(6):  # made-up edits of one text; many differ more from each other than from it
        base = words(260, 100 + family).split(" ")
        for _ in range(25):
            copy = list(base)
            for at in rng.sample(range(len(base)), rng.randrange(12)):
                copy[at] = words(1, rng.randrange(10**9))
            texts.append(" ".join(copy))
    texts += [words(3, 1), words(3, 1) + " ", "a a a a a a a a a", "a a a a a a a a a a"]
    grams = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in map(str.split, texts)]
    lowest = list(range(len(texts)))
    for i, one in enumerate(grams):
        for j in range(i):
            if lowest[i] != lowest[j] and _similar(one, grams[j]):
                old, new = max(lowest[i], lowest[j]), min(lowest[i], lowest[j])
                lowest = [new if x == old else x for x in lowest]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.class_id for r in found.orderBy("doc_id").collect()] == lowest
    assert len(set(lowest)) > 10


def test_stages_keep_columns_of_any_name(spark):
    """Extra columns that are named like those the stages make inside."""
    names = "measures kept_row row copy times mix_id mix_taken size slice turn cut_id cut_text key words bands signature class_id node taken before".split()
    rows = [(i, words(200, i), "a", *("x" for _ in names)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for stage in (quality_rules.keep_good, near_dedup.drop_near_duplicates, repeats.without_repeats, mixture.take_mix):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(rows)


def test_token_files_of_an_empty_table_and_null_ids(spark, scratch_dir, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(empty, f"{scratch_dir}/none", path, 2, 50_257)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").isEmpty()
    docs = spark.createDataFrame([(None, "one two"), (None, None), (2**60 + 1, "one")], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/some", path, 2, 50_257)
    found = token_files.read_token_files(spark, f"{scratch_dir}/some").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 2**60 + 1]


def test_null_and_repeated_ids(spark):
    """Repeated rows, one id with two texts and rows without an id all keep their own results."""
    rows = [(1, words(300, 1), "a"), (1, words(300, 1), "a"), (1, words(400, 2), None), (None, words(350, 3), "b"), (None, None, "b"), (2, "", "a"), (-5, words(90, 6), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids = sorted(str(r[0]) for r in rows)
    found = lambda df: sorted(str(r.doc_id) for r in df.collect())
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert found(quality_rules.quality_report(docs)) == ids
    assert found(shards.shard_documents(docs, 4)) == ids
    assert found(mixture.mix_documents(docs)) == ids
    assert found(near_dedup.near_duplicates(docs)) == ids
    assert found(fingerprints.compare_edits(docs, 3)) == ids
    assert found(packing.pack_documents(docs, path)) == ids
    assert found(repeats.remove_repeats(docs)) == ids
    assert found(toxicity.score_toxicity(docs, spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, toxic int"))) == ids

    one_each = near_dedup.drop_near_duplicates(docs)
    assert sorted(str(r.text) for r in one_each.collect()) == sorted({str(r[1]) for r in rows})
    assert sorted(r.text for r in repeats.without_repeats(docs.where("text != ''")).collect()) == sorted([rows[2][1], rows[3][1], rows[6][1]])
    texts = {r.text for r in mixture.take_mix(docs).collect()}
    assert all(any((r[1] or "").startswith(t) for r in rows) for t in texts)
