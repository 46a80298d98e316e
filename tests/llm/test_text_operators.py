"""Training text operators against brute force, exact round trips and laws, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoaffinity.llm import (contamination, jaccard_join, language, quotes, repeats, resample, segmentation,
                             token_files, url_filter, winnowing)

VOCABULARY = ["river", "Stone", "über", "a", "the", "naïve", "x1", "lamp,", "東京", "end."]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list:
    """Invented texts with nulls, blanks, copies, near copies and a shared passage."""
    rng = random.Random(5)
    base = [" ".join(rng.choice(VOCABULARY) for _ in range(n)) for n in (1, 3, 12, 40, 90, 200)]
    shared = " ".join(rng.choice(VOCABULARY) + str(i) for i in range(30))
    near = base[4].split()
    near[7] = "changed"
    return [None, "", "  \n ", *base, base[4], " ".join(near), base[3] + "\n" + shared, shared + "  " + base[2], shared,
            "same " * 50, "same " * 50, "x" * 300]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i * 3, t, "kept", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, copy string, n_words int")


def test_repeats_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 9):
            run = tuple(words[at: at + 10])
            gone |= set(range(at, at + 10)) if run in seen else set()
            seen.add(run)
        want[i * 3] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    for r in repeats.remove_repeats(docs, size=10).collect():
        assert (r.n_words, r.n_removed, (r.text or "").encode().split()) == want[r.doc_id]
        assert r.copy == "kept"
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(docs, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i * 3] = {tuple(words[j: j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_contamination_finds_items_of_any_length(spark, docs, texts):
    items = spark.createDataFrame([(1, " ".join(texts[5].split()[2:7]).upper()), (2, "nowhere to be found"), (3, None),
                                   (4, "SAME"), (None, "x1")], "item_id int, text string")
    found = {r.doc_id: r for r in contamination.judge_contamination(docs, items, size=4).collect()}
    assert len(found) == len(texts)
    assert found[0].n_words == found[0].n_hit == 0 and not found[0].contaminated
    assert found[14 * 3].n_hit == 50 and found[14 * 3]["items"] == ["4"] and found[14 * 3].contaminated
    assert "2" not in {i for r in found.values() for i in r["items"]}


def test_segmentations_restore_texts_and_differ(docs, texts):
    model = tokenizer("piece_bpe_32k.model")
    cut = segmentation.sample_segmentations(docs, model, k=3)
    rows = segmentation.decode_ids(cut.withColumn("ids", F.element_at("segmentations", -1)), model).collect()
    for r in rows:
        assert r.decoded == (r.text or "")
        assert len({tuple(s) for s in r.segmentations}) == len(r.segmentations) == len(r.log_inclusions)
        assert all(x <= 0 for x in r.log_inclusions)
    again = {r.doc_id: r.segmentations for r in segmentation.sample_segmentations(docs.repartition(5), model, k=3).collect()}
    assert again == {r.doc_id: r.segmentations for r in rows}


def test_token_files_hold_the_tokenizer_ids(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    odd = docs.union(spark.createDataFrame([(900, "two  spaces \n and\xa0 more ", "", 1), (901, " ", "", 1)], docs.schema))
    token_files.write_token_files(odd, scratch + "/tokens", path)
    read = {r.doc_id: r.ids for r in token_files.read_token_files(spark, scratch + "/tokens").collect()}
    whole = Tokenizer.from_file(path)
    assert read == {r.doc_id: whole.encode(r.text or "", add_special_tokens=False).ids + [0] for r in odd.collect()}
    starts = {r.doc_id: r.start for r in token_files.token_positions(spark, scratch + "/tokens").collect()}
    at = 0
    for k in sorted(read):
        assert starts[k] == at
        at += len(read[k])


@pytest.mark.parametrize("remember", [0, 1_000_000])
def test_encoder_gives_the_tokenizer_ids_around_odd_spaces(texts, remember):
    # invented texts whose spaces, marks and special words could shift ids between neighbouring words
    odd = [*texts, "a  b\n c ", " x", "<|endoftext|> b é \x1c a  b", "a <|endoftext|> b",
           "a  <|endoftext|><|endoftext|>  b<|endoftext|>c ", "don't 's  'll", "tab\t x \t y", " ", "👩‍💻 ok\u00a0 no"]
    encoder = token_files.ChunkEncoder(tokenizer("byte_bpe_50k.json"), remember)
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for _ in range(2):
        values, offsets = encoder.encode(pa.array(odd, pa.string()))
        for text, start, end in zip(odd, offsets[:-1], offsets[1:]):
            assert values[start:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_language_of_learned_and_wordless_texts(spark):
    """Two invented languages with their own words."""
    rng = random.Random(2)
    words = {"aa": ["bodo", "dobu", "ludo"], "zz": ["kirri", "irrik", "rikki"]}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(30)), k) for i in range(20) for k in words]
    labelled = spark.createDataFrame(rows + [(99, None, "aa"), (98, "123 !", None), (97, "½ ² Ⅷ", None)], "doc_id int, text string, lang string")
    found = language.identify_language(labelled, language.sample_dictionaries(labelled, documents=5)).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in found if r.doc_id < 90)
    assert all(r.lang_pred == "und" and r.rejected and r.score == 0 for r in found if r.doc_id > 90)
    assert language.sample_dictionaries(labelled.limit(0)) == {}


def test_copies_leave_room_for_other_texts_of_a_language(spark):
    """Made-up words, one a text: 300 different ones beside many copies of another, and a language of three."""
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    rows = spark.range(300).select(word.alias("text"), F.lit("aa").alias("lang")).union(
        spark.range(100_000).select(F.lit("copy"), F.lit("aa"))).union(spark.range(3).select(word, F.lit("zz")))
    found = language.sample_dictionaries(rows)
    assert {k: len(set(v.split())) for k, v in found.items()} == {"aa": 30, "zz": 3}


def test_winnowed_passages_share_a_hash(spark, docs, texts):
    passage = " ".join(f"w{i}" for i in range(12))
    pair = spark.createDataFrame([(1, "left words here " + passage + " tail"), (2, passage + " other end")], "i int, text string")
    a, b = winnowing.with_fingerprint(pair, "text").withColumn("h", winnowing.hash_set(F.col("fingerprint"))).orderBy("i").collect()
    assert set(a.h) & set(b.h)
    prints = winnowing.with_fingerprint(docs, "text").collect()
    assert [len(r.fingerprint) > 0 for r in prints] == [bool((r.text or "").split()) for r in prints]


def test_cascade_is_exact_over_its_universe(spark):
    listed = spark.range(0, 3000, 7).selectExpr("concat('k', id) key")
    cascade = url_filter.BloomCascade(listed, spark.range(3000).selectExpr("concat('k', id) key"), bits_per_key=4, hashes=2)
    assert len(cascade.levels) > 1
    found = spark.range(3000).where(cascade.contains(F.concat(F.lit("k"), F.col("id")))).collect()
    assert {r.id for r in found} == set(range(0, 3000, 7))


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("b.org", "/", "block"), ("a.b.org", "/x/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.B.org/x/1?q", "https://a.b.org/y", "http://xb.org/", "http://b.org", None, "nothing", "http://b.org/#f"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    found = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [("a.b.org/x/", "allow"), ("b.org/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
                     (None, "allow"), ("b.org/", "block")]


def test_replies_find_what_they_quote(spark):
    """An invented exchange: the third turn answers the first, quoting the second inside."""
    turns = [("c", 0, "user", "Where is it?"), ("c", 1, "guest", "> where  is it?\nOver there."),
             ("c", 2, "user", ">> Where is it?\n> Over there.\nThanks"), ("c", 3, "user", None), ("c", 4, "user", "> unknown\nhm")]
    found = {r.turn: (r.parent, r.root, r.depth, r.body) for r in
             quotes.link_replies(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()}
    assert found == {0: (None, 0, 0, "Where is it?"), 1: (0, 0, 1, "Over there."), 2: (1, 0, 2, "Thanks"),
                     3: (None, 3, 0, ""), 4: (None, 4, 0, "hm")}


def test_replies_find_what_they_quote_in_part(spark):
    """An invented exchange: one line, a paragraph broken anew, and answers between quotes; a greeting is shared."""
    turns = [(0, "Good morning to all of you\n\nFirst point"),
             (1, "Good morning to all of you\n\nThe lamp is\nbroken\n\nAnd the door\n\nSee you"),
             (2, "> And the door\nWhich one?"), (3, "> The lamp\n> is broken\nSince when?"),
             (4, "> Good morning to all of you\nHello\n> See you\nBye"), (5, "> First point\nYes"), (6, ">> See you\n> Bye\nSoon")]
    found = quotes.link_replies(spark.createDataFrame([("c", t, "user", x) for t, x in turns],
                                                      "conv_id string, turn int, role string, text string")).collect()
    assert {r.turn: r.parent for r in found} == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: 0, 6: 4}
    assert {r.turn: r.body for r in found}[4] == "Hello\nBye"


def test_resampling_prefers_the_target_and_cuts_exactly(spark):
    rows = [(i, ("good fine words " if i % 2 else "bad awful noise ") * 5, i % 2 == 1) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, target boolean")
    kept = resample.resample(docs, "target", fraction=0.4).collect()
    assert len(kept) == 80 and sum(r.doc_id % 2 for r in kept) > 76
    ties = spark.createDataFrame([(i, 1.0) for i in range(50)] + [(99, 2.0)], "doc_id long, v double")
    assert {r.doc_id for r in resample.top_rows(ties, "v", "doc_id", 4, at_once=3).collect()} == {99, 0, 1, 2}


def test_resampling_sees_the_order_of_words(spark):
    """Made-up texts of the same words, whose order alone sets the target apart."""
    rows = [(i, ("one calm lake " if i % 2 else "lake calm one ") * 5, i % 2 == 1) for i in range(200)]
    kept = resample.resample(spark.createDataFrame(rows, "doc_id long, text string, target boolean"), "target", fraction=0.4).collect()
    assert len(kept) == 80 and sum(r.doc_id % 2 for r in kept) > 76


def test_replies_are_ordered_under_what_they_answer(spark):
    """An invented exchange: two answers to the first turn, then a reply to the first of them."""
    turns = [(0, "Who comes?"), (1, "> Who comes?\nI do"), (2, "> Who comes?\nNot me"), (3, "> I do\nGood")]
    found = quotes.link_replies(spark.createDataFrame([("c", t, "user", x) for t, x in turns],
                                                      "conv_id string, turn int, role string, text string"))
    assert [(r.turn, r.path) for r in found.orderBy("conv_id", "path").collect()] == [
        (0, [0]), (1, [0, 1]), (3, [0, 1, 3]), (2, [0, 2])]


EMPTY = "doc_id long, text string, lang string, good boolean, conv_id long, turn int, role string, url string, item_id int"


@pytest.mark.parametrize("apply", [
    lambda d: resample.resample(d, "good", 0.5),
    lambda d: segmentation.sample_segmentations(d, tokenizer("piece_bpe_32k.model")),
    lambda d: language.identify_language(d, language.sample_dictionaries(d)),
    lambda d: winnowing.with_fingerprint(d, "text"),
    lambda d: contamination.judge_contamination(d, d),
    lambda d: url_filter.judge_urls(d, d.selectExpr("url host", "text path", "role verdict")),
    lambda d: quotes.link_replies(d),
    lambda d: jaccard_join.link_similar(d),
    lambda d: repeats.remove_repeats(d),
], ids=["resample", "segment", "language", "winnow", "contamination", "url", "quotes", "similar", "repeats"])
def test_empty_tables_stay_empty(spark, apply):
    assert apply(spark.createDataFrame([], EMPTY)).count() == 0


def test_columns_of_any_name_pass_through(spark):
    names = ["words", "least", "seed", "own", "seeded", "copied", "first", "facts", "_seed", "_words", "_least", "_key", "_copy", "_seeds"]
    df = spark.createDataFrame([(1, "a few plain words here", *names)], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    for out in (winnowing.with_fingerprint(df, "text"), repeats.remove_repeats(df),
                segmentation.sample_segmentations(df, tokenizer("piece_bpe_32k.model"), verify=True)):
        assert out.select(*names).first() == tuple(names)


def test_samples_follow_the_pieces_probabilities(spark):
    """Over many keys, a short word is cut each way as often as a full listing of its cuts says."""
    pieces = segmentation.worker_pieces(tokenizer("piece_bpe_32k.model"))
    known = {pieces.bytes[a: a + n].tobytes(): i for i, (a, n) in enumerate(zip(pieces.start.tolist(), pieces.length.tolist())) if n}
    known |= {bytes([b]): i for b, i in enumerate(pieces.byte_id) if bytes([b]) not in known}

    def cuts(rest: bytes):
        if not rest:
            yield (), 0.0
        for n in range(1, len(rest) + 1):
            i = known.get(rest[:n])
            if i is not None and i not in pieces.byte_id:
                for more, p in cuts(rest[n:]):
                    yield (i, *more), p + pieces.log_p[i]

    every = dict(cuts(b" the"))
    total = sum(np.exp(p) for p in every.values())
    chance = {c: np.exp(p) / total for c, p in every.items()}
    n = 20_000
    rows = segmentation.sample_segmentations(spark.range(n).select(F.col("id").alias("doc_id"), F.lit("the").alias("text")),
                                             tokenizer("piece_bpe_32k.model")).select("segmentations").collect()
    first = collections.Counter(tuple(r.segmentations[0]) for r in rows)
    assert set(first) <= set(chance) and all(r.segmentations[0] != r.segmentations[1] for r in rows)
    for cut, p in chance.items():
        assert abs(first[cut] / n - p) < 5 * (p * (1 - p) / n) ** 0.5 + 1e-4
        # second draws follow the same chances without the first one
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != cut)
        seen = sum(tuple(r.segmentations[1]) == cut for r in rows) / n
        assert abs(seen - second) < 5 * (second * (1 - second) / n) ** 0.5 + 1e-4
