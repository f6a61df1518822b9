"""Each corpus operator on small tables against plain versions.

All texts, keys and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from tabwright.llm import (
    exact_dedup,
    mixing,
    neighbours,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)

# Besides usual columns: names that operators might use for themselves.
SCHEMA = "doc_id long, text string, source string, size string, row string, n int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", None, 1) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(1)
    words = ["alpha", "beta", "gamma", "delta", "tau", "pi"]
    rows = [(i, " ".join(pick.choices(words, k=pick.randint(1, 60))), pick.choice("abc")) for i in range(200)]
    rows += [(1000 + i, "the same text", "a") for i in range(120)]
    rows += [(5000, None, None), (5001, "", "b"), (5001, "", "b"), (None, "no id", "c"), (5002, "long " * 30_000, "c"), (5003, " \t\n", "a")]
    return table(spark, rows).cache()


def test_copies_are_grouped_by_exact_text(docs):
    want = {}
    for r in docs.collect():
        want.setdefault(r.text or "", []).append(r.doc_id)
    got = exact_dedup.copy_groups(docs).collect()
    assert len(got) == docs.count()
    by_sha = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in want.items()}
    for r in got:
        ids = by_sha[r.text_sha256]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert Counter(r.text_sha256 for r in got if r.kept) == dict.fromkeys(by_sha, 1)


@pytest.mark.parametrize("words", [1, exact_dedup.FILTER_WORDS])
def test_one_of_each_text_stays_however_full_the_filter_is(docs, words):
    kept = exact_dedup.drop_copies(docs, words=words)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) == {r.text or "" for r in docs.collect()}


def _fill(sizes, weights, epochs):
    """Water-filling step by step."""
    target, free, left = {}, dict(zip(sizes, itertools.cycle(weights))), float(sum(sizes.values()))
    while free:
        level = left / sum(free.values())
        full = [s for s in free if level * free[s] >= epochs * sizes[s]]
        if not full:
            return target | {s: level * w for s, w in free.items()}
        for s in full:
            target[s] = epochs * sizes[s]
            left -= target[s]
            del free[s]
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 10, "d": 0}, {"a": 5}, {"a": 7, "b": 7, "c": 7, "d": 900, "e": 1}])
def test_water_filling_reshares_what_capped_sources_cannot_give(spark, sizes):
    rows = mixing.water_fill(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [1, 2, 3]).collect()
    want = _fill(sizes, [1, 2, 3], 3)
    assert {r.source: pytest.approx(r.target) for r in rows} == want


def test_mix_comes_near_its_targets_and_is_repeatable(spark, docs):
    rows = mixing.measured(docs.filter("doc_id != 5002 or doc_id is null"))
    taken = [mixing.with_times(rows, mixing.mix_plan(rows.select("source", "mix_size", "mix_hash"))) for _ in range(2)]
    first, second = (sorted((str(r.doc_id), r.mix_times, r.mix_size) for r in t.collect()) for t in taken)
    assert first == second and len(first) == rows.count() and all(n <= 3 for _, n, _ in first)
    per_source = taken[0].groupBy("source").agg(F.sum(F.col("mix_size") * F.col("mix_times")).alias("got"), F.first("mix_target").alias("target"))
    assert all(abs(r.got - r.target) <= 30 for r in per_source.collect())
    assert mixing.mixed(docs).columns == docs.columns


def test_shards_have_even_bytes_and_gapless_slots(docs):
    got = sharding.into_shards(docs.filter("doc_id != 5002"), shards=4, range_rows=20).withColumn("bytes", sharding.text_size("text")).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r.shard] += r.bytes
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == docs.count() - 2 and set(sizes) == {0, 1, 2, 3}
    assert max(sizes.values()) - min(sizes.values()) < 1000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def _fingerprint(text, shingle=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "A b C d É", "one two  three\nfour five six", "same " * 50])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text, 4) == _fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 3, 4])
def test_links_connect_all_near_fingerprints(spark, max_bits):
    pick = random.Random(max_bits)
    prints = {pick.getrandbits(64) for _ in range(300)} | {0}
    for p in list(prints)[:60]:
        for _ in range(4):
            p ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 5)))
            prints.add(p)
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), max_bits, sample=200, askers=1)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    top = {p: p for (p,) in signed}

    def find(p):
        while top[p] != p:
            p = top[p]
        return p

    for (a,), (b,) in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
            top[find(a)] = find(b)
    groups = lambda name: {frozenset(g) for g in _groups([p for (p,) in signed], name)}
    assert groups(find) == groups(lambda p: found.get(p, p))


def _groups(items, name):
    out = {}
    for i in items:
        out.setdefault(name(i), []).append(i)
    return out.values()


def test_one_of_each_component_stays(docs):
    found = simhash.near_components(docs)
    kept = simhash.drop_near_copies(exact_dedup.drop_copies(docs))
    assert found.count() == docs.count() and kept.columns == docs.columns
    assert kept.count() == found.select("component").distinct().count()


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(500)] + [(900, 901)], "a long, b long")
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert len({found[i] for i in range(501)}) == 1 and found[900] == found[901] != found[0]


@pytest.mark.parametrize("word,kind", [("idiot", "exact"), ("idiots", "exact"), ("idoit", None), ("idot", "near"), ("idiit", "near"), ("iddiot", "near"), ("scm", None), ("id", None), ("idjots", "near"), ("id1ot", "near"), ("id1ots", "near"), ("idio", "near"), ("idiom", "near"), ("idioms", None), ("worthlezzness", None), ("worhtless", None), ("wothlessness", "near"), ("id10t", None)])
def test_automaton_finds_terms_within_one_edit(word, kind):
    automaton = toxicity.lexicon_automaton(["idiot", "scum", "worthless"])
    hits = list(toxicity.find_terms([f"a {word} b"], automaton))[0]
    assert [(a, b, e) for a, b, e in hits] == ([(2, 2 + len(word), kind == "exact")] if kind else [])


def test_quoted_insults_count_less():
    text = 'he said "you idiot" loudly'
    start = text.index("idiot")
    assert toxicity.is_quoted(text, start, start + 5) and not toxicity.is_quoted("what an idiot you are", 8, 13)


def test_toxicity_is_learned_from_labels(spark):
    pick, plain = random.Random(3), ["river", "stone", "cloud", "green", "table", "window", "seven", "walks"]
    rows = []
    for i in range(400):
        words = pick.choices(plain, k=30)
        if i % 5 == 0:
            for place in pick.sample(range(30), 3):
                words[place] = pick.choice(["grunfel", "snorbit"])
        rows.append((" ".join(words), int(i % 5 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    assert set(model.terms) == {"grunfel", "snorbit"}
    scores = model.score(["you grunfel river snorbit", "river and stone", "", None])
    assert scores[0] > 0.5 > 0.3 > scores[1:].max()
    # Misspelt on purpose.
    assert model.score(["you grunfal river snorbitt and grumfel snorbi"])[0] > 0.5
    empty = spark.createDataFrame([], "text string, label int")
    assert toxicity.with_scores(empty, model).count() == 0 and not toxicity.fit(empty).terms


def test_words_of_clean_documents_are_no_misspelt_terms(spark):
    rows = [("you grunfel there", 1)] * 4 + [("the grunfol and the grunfolds", 0)] * 6 + [("grunfal", 0)]
    table = spark.createDataFrame(rows, "text string, label int")
    harmless = toxicity.harmless_words(table, toxicity.lexicon_automaton(["grunfel"]))
    assert "grunfol" in harmless and "grunfal" not in harmless
    automaton = toxicity.lexicon_automaton(["grunfel"], harmless=harmless)
    assert [len(h) for h in toxicity.find_terms(["grunfol", "grunfal", "grunfel"], automaton)] == [0, 1, 1]


@pytest.mark.parametrize("text,at", [("你是白痴吗", [2]), ("この馬鹿野郎め。馬鹿", [2, 8]), ("너는 바보야", [3]), ("白天", []), ("一个 idiot", [3]), ("你是idiot吗", [2])])
def test_terms_are_found_in_every_script(text, at):
    automaton = toxicity.lexicon_automaton(["白痴", "馬鹿", "바보", "idiot"])
    assert [a for a, _, exact in next(toxicity.find_terms([text], automaton)) if exact] == at


def test_terms_are_learned_where_no_spaces_part_words(spark):
    pick = random.Random(4)
    # Made-up sentences of random characters, some with an insult.
    plain = lambda n: "".join(pick.choices("山水天地人大小中上下日月火木金土", k=n))
    rows = [(plain(20) + ("白痴" + plain(9) + "白痴" if i % 5 == 0 else "") + plain(20), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    toxic, clean = model.score(["山水白痴天地白痴", "山水天地"])
    assert "白痴" in model.terms and toxic > 0.5 > clean


def test_packing_fills_sequences_and_places_every_piece_once(spark):
    pick = random.Random(5)
    rows = [(i, 0, pick.choice([3, 7, 64, 50, 33, pick.randint(1, 64)])) for i in range(500)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, start long, length long"), width=64, group_rows=50).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((i, n) for i, _, n in rows)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # Fewer sequences can't hold all tokens, nor all pieces of more than half a sequence; the method comes near.
    fewest = max(-(-sum(n for *_, n in rows) // 64), sum(n > 32 for *_, n in rows))
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * fewest


def test_tokens_are_those_of_the_whole_text(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts that put signs, marks, white space and special tokens next to letters.
    texts = ["", None, " \n", "don't stop.\n\nNow", "a<|endoftext|>x <|ENDOFTEXT|>", "e\u0301 a\u0301. =\u0338 H\u0331", "\u00bd3x_y\u201d.\u201d", "q\x1cz\t\u03a3\u0391\u03a3,", "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, found = Tokenizer.from_file(vocabulary), {}
    for r in packing.token_pieces(docs, vocabulary, with_ids=True).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(struct.unpack(f"<{r.length}I", r.ids))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID] for i, t in enumerate(texts)}


def test_full_memory_keeps_the_words_at_hand(monkeypatch):
    """Words are encoded again only if the texts at hand lack them when the memory fills."""
    tokenizer, asked, known = Tokenizer(WordLevel({w: i for i, w in enumerate("abcdef")}, unk_token="a")), [], {}
    tokenizer.pre_tokenizer = Whitespace()
    remember = packing._remember
    monkeypatch.setattr(packing, "_remember", lambda t, k, new: (asked.append(sorted(new)), remember(t, k, new)))
    monkeypatch.setattr(packing, "_MEMORY", 4)
    for text in ("a b c b", "b c d e", "b a"):
        ids = b"".join(packing._token_bytes(tokenizer, known, pa.array([text])))
        assert struct.unpack(f"<{len(text.split())}I", ids) == tuple(map("abcdef".index, text.split()))
    assert asked == [["a", "b", "c"], ["d", "e"], ["a"]]


def test_parts_end_where_a_sign_follows_letters():
    texts = ["don't x_y a-b-c", None, "", "été, e\u0301, ½3.\n\nabc1", " <|endoftext|>x ", "山水。人,"]
    parts, ends = packing._parts(pa.array(texts))
    want = [["don", "'t", "x", "_y", "a", "-b-c"], [], [], ["été", ",", "e\u0301,", "½3.", "abc", "1"], ["<|endoftext|>x"], ["山水。人,"]]
    assert [parts.to_pylist()[a:b] for a, b in zip([0, *ends], ends)] == want


def test_each_vocabulary_has_its_own_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "One two THREE one")], "doc_id long, text string").coalesce(1)
    for words in (["one", "two", "THREE", "One"], ["two", "One", "one", "THREE"]):
        tokenizer = Tokenizer(WordLevel({w: i for i, w in enumerate(words)}, unk_token="one"))
        tokenizer.pre_tokenizer = Whitespace()
        tokenizer.save(path := str(tmp_path / f"{words[0]}.json"))
        (row,) = packing.token_pieces(docs, path, with_ids=True).collect()
        assert struct.unpack("<5I", row.ids) == (*map(words.index, ["One", "two", "THREE", "one"]), packing.END_ID)


@pytest.mark.parametrize("counts,room", [({5: 2, 7: 1}, 11), ({4: 3}, 3), ({}, 9), ({2: 9, 9: 1}, 13)])
def test_closest_fill_is_the_best_there_is(counts, room):
    chosen = packing.closest_fill(counts, room)
    sums = {sum(c) for k in range(12) for c in itertools.combinations([n for n, c in counts.items() for _ in range(c)], k)}
    assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
    assert all(k <= counts[n] for n, k in chosen.items())


def test_chains_get_their_likeliest_tags():
    """Against the sum of every possible tagging of short chains."""
    random = np.random.default_rng(2)
    for length in (1, 2, 5, 6):
        field = secret_scan.Field()
        field.steps = random.normal(size=(3, 3)) * 2
        emit = random.normal(size=(length, 3)) * 3
        steps = field._after()
        score = lambda tags: sum(emit[i, t] + steps[tags[i - 1] if i else secret_scan._O, t] for i, t in enumerate(tags))
        best = max(itertools.product(range(3), repeat=length), key=score)
        assert tuple(field.decode(emit)) == best == tuple(field.tag(emit))


def test_rules_judge_hosts_subdomains_and_paths(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://WWW.Example.com/en/1?x=/y", "https://a.example.com/en/", "http://example.com/de/", "http://notexample.org", None, "no scheme", "x://com#/a"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, label string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert [got[i].url_rule for i in range(7)] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None]
    assert (got[0].url_host, got[0].url_path, got[6].url_host, got[5].url_host) == ("www.example.com", "/en/1", "com", "")
    assert {r.url_verdict for r in got.values()} <= {"allow", "block"} and url_filter.judge(pages.limit(0), rules).count() == 0


def test_folders_count_beyond_the_fitting_sample(spark):
    pick = random.Random(6)
    verdicts = {f"{pick.getrandbits(32):08x}": v for v in ("allow", "block") for _ in range(25)}
    urls = [f"http://rules.com/{f}/{i}" for f in verdicts for i in range(6)] + [f"http://other.com/{f}/7" for f in verdicts]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    judged = url_filter.judge(pages, [(v, f"rules.com/{f}/") for f, v in verdicts.items()], rows=50).filter("url_rule is null").collect()
    right = [r.url_verdict == verdicts[r.url.split("/")[3]] for r in judged]
    assert len(right) == 50 and sum(right) >= 48


def test_blocks_of_vectors_and_of_queries_are_bounded(spark):
    rows = spark.range(900).select("id", F.array(F.rand(0), F.rand(1)).alias("v"), F.lit(True).alias("asks")).cache()
    placed, asking = neighbours.in_blocks(rows, 100)
    for side in (placed, asking):
        assert side.groupBy("block", "part").count().agg(F.max("count")).first()[0] < 200
    pairs = placed.withColumnRenamed("id", "other").join(asking.select("block", "part", "id"), ["block", "part"])
    assert pairs.count() == pairs.select("other", "id").distinct().count() == 900 * 900


def test_vectors_find_their_true_neighbours(spark):
    points = np.random.default_rng(0).normal(size=(900, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (2004, points[0].tolist())]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=5, block=200).collect()
    ids, vectors = np.append(np.arange(900), 2004), np.vstack([points, points[:1]])
    hits = 0
    for q in range(0, 900, 100):
        away = np.sqrt(((vectors - points[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(r.score == pytest.approx(away[ids == r.vec_id][0]) for r in own)
        hits += len({r.vec_id for r in own} & set(ids[np.argsort(away)[:5]].tolist()))
    assert hits >= 0.9 * 45


def test_many_queries_get_the_same_neighbours_as_few(spark):
    points = np.random.default_rng(1).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    few, many = (neighbours.nearest(table, F.col("vec_id") % n == 0, k=3, block=100).filter("query_id % 50 = 0").collect() for n in (50, 1))
    assert len(few) == 36 and sorted(few) == sorted(many)


def test_weak_labels_reveal_which_labellers_are_right():
    pick = np.random.default_rng(0)
    truth = pick.random(4000) < 0.8
    votes = np.stack([np.where(pick.random(4000) < right, truth, ~truth) * 2 - 1 for right in (0.99, 0.98, 0.97, 0.96)], axis=1)
    kinds, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality.estimate(kinds, counts.astype(float))[place.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.98


def test_quality_of_odd_texts(spark, docs):
    scored = quality.with_quality(docs).collect()
    assert len(scored) == docs.count() and all(0 <= r.quality_score <= 1 for r in scored)
    assert all(r.quality_score == 0 for r in scored if not (r.text or "").strip())
    assert quality.with_quality(docs.limit(0)).count() == 0


def test_patterns_find_secrets_from_left_to_right():
    text = 'x PassWord: "abc-12" token: short api_key=token=12 AKIA' + "A" * 16 + " " + "0f" * 12
    found = secret_scan.pattern_spans(text)
    assert [k for k, *_ in found] == ["assign", "assign", "access", "hex"]
    assert [text[a:b] for _, a, b in found[:2]] == ['PassWord: "abc-12', "api_key=token=12"]


def test_field_learns_to_add_what_looks_alike(spark):
    pick = random.Random(2)
    key = lambda: "".join(pick.choices("0123456789abcdef", k=20))
    rows = [(f"set password={key()} now" if i % 2 else f"on page {i} of 90 there are {i * 7} words",) for i in range(300)]
    field = secret_scan.fit(spark.createDataFrame(rows, "text string"))
    lone = f"we use pass={key()} here and page 12 too"
    assert [k for k, *_ in secret_scan.all_spans(lone, field)] == ["model"]
    assert secret_scan.all_spans("on page 31 of 90", field) == [] == secret_scan.all_spans(None, field)


def test_texts_are_tagged_together_as_they_are_alone(monkeypatch):
    pick, weights = random.Random(5), np.random.default_rng(5)
    # Made-up words, some like keys; the random weights call many of them secret.
    words = ["".join(pick.choices("abcxyzAB019_.,:é", k=pick.randint(1, 14))) for _ in range(300)]
    texts = [None, "", " "] + [" ".join(pick.choices(words, k=pick.randint(1, 30))) for _ in range(80)] + ["password=abcdef12", ""]
    field = secret_scan.Field()
    field.words, field.steps = weights.normal(size=field.words.shape) + [0, 0, 0.1], weights.normal(size=(3, 3)) / 4
    alone = [secret_scan.all_spans(t, field) for t in texts]
    calls, traits = [], secret_scan._traits
    monkeypatch.setattr(secret_scan, "_traits", lambda new: calls.append(len(new)) or traits(new))
    field._forget(0)
    assert secret_scan.spans_of_texts(texts, field) == alone and sum(map(len, alone)) > 80
    # New words are worked out together and once, however many texts hold them.
    assert calls == [len({w for t in texts for w in (t or "").split()} | {""})]
    monkeypatch.setattr(secret_scan, "_BLOCK", 50)
    assert secret_scan.spans_of_texts(texts, field) == alone and secret_scan.spans_of_texts([], field) == []


def test_words_have_the_entropy_of_their_characters():
    words = ["a", "aaaa", "ab", "aabc", "aaaaaabbbccc", "", "aaaaaaaaaaab", "été", "0123456789abcdef"]
    chars = secret_scan._code_points("\n".join(words))
    got = secret_scan._entropies(chars, np.cumsum(chars == ord("\n")), len(words))
    assert got == [f"{-sum(w.count(c) / len(w) * math.log2(w.count(c) / len(w)) for c in set(w)):.0f}" for w in words]


def test_field_finds_secrets_of_letters_only(spark):
    pick = random.Random(7)
    # Made-up keys without any digit.
    key = lambda: "".join(pick.choices("abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", k=12))
    rows = [(f"please set password: {key()} now" if i % 2 else f"on page {i} there are many Words and other things to read",) for i in range(300)]
    field = secret_scan.fit(spark.createDataFrame(rows, "text string"))
    text = "please set pwd: KqvTnBxWzRfL now"
    assert [text[a:b] for _, a, b in secret_scan.all_spans(text, field)] == ["KqvTnBxWzRfL"]
    assert secret_scan.all_spans("there are other things to read", field) == []
    for emit in np.random.default_rng(0).normal(scale=6, size=(50, 40, 3)) + [0, 0, 12]:
        assert field.tag(emit).tolist() == field.decode(emit)
