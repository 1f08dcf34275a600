"""Operators on documents: against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import os
import time
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from quayside.llm import byte_pairs, class_model, html_text, mixing, quality, simhash, token_files, toxicity

DOCS = "doc_id long, text string, source string, score string, size int"
ODD_TEXTS = [None, "", " ", "one", "a  b\n\n c\t", "Don't  stop… 第三   é!", "x" * 70_000, "word " * 40_000, " " * 120_000 + "end"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated rows, with columns named as those the operators make."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate([*ODD_TEXTS, "same text here again", "same text here again"])]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None)], DOCS)


def test_byte_pairs_equal_the_library_and_decode(spark, odd):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_pairs.BytePairs(spark, ranks)
    with open(ranks, "rb") as file:
        encoding = byte_pairs._encoding(file.read())
    assert isinstance(encoding, tiktoken.Encoding)
    encoded = byte_pairs.encode_documents(odd, vocabulary, chunk=1_000, overlap=50).withColumn("text", vocabulary.decode("ids"))
    got = sorted((r["doc_id"] if r["doc_id"] is not None else -1, bytes(r["ids"]), bytes(r["text"])) for r in encoded.collect())
    texts = [(r["doc_id"] if r["doc_id"] is not None else -1, r["text"] or "") for r in odd.collect()]
    assert got == sorted((i, np.array(encoding.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in texts)
    assert byte_pairs.encode_documents(odd.limit(0), vocabulary).count() == 0


def test_seams_after_characters_beyond_16_bits(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as file:
        encoding = byte_pairs._encoding(file.read())
    texts = ["😀ab cd " * 1_000, "𝒳 \n😀😀 word word" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = byte_pairs.encode_documents(docs, byte_pairs.BytePairs(spark, ranks), chunk=1_000, overlap=50).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in got} == dict(enumerate(map(encoding.encode_ordinary, texts)))


def test_token_files_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    definition = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(definition)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(odd, definition, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    want = sorted(odd.select("doc_id", "text").collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    assert [r["doc_id"] for r in rows] == [r["doc_id"] for r in want]
    at = 0
    for row, doc in zip(rows, want):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        assert row["start"] == at and np.frombuffer(row["ids"], "<u4").tolist() == ids
        at += len(ids)
    token_files.write_token_files(odd.limit(0), definition, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_blocks_hold_any_ids():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(5, np.uint32), rng.integers(0, 2**32, 5_000, dtype=np.uint32), np.r_[np.full(4_000, 7), 2**32 - 1].astype(np.uint32)):
        starts, data = token_files.pack_blocks(ids)
        assert (np.concatenate([token_files.unpack_block(data, s) for s in starts]) == ids).all()


def _plain_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 2**63, 60)]
    prints = [b ^ sum(1 << int(i) for i in rng.choice(64, rng.integers(0, 7), replace=False)) for b in base for _ in range(8)] + [0, 0]
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    groups = simhash.near_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    got = {r["fingerprint"]: r["component_id"] for r in groups.collect()}
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(prints):
            low = min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
            changed, root[i] = changed or low < root[i], min(low, root[i])
    assert [got[f] for _, f in rows] == root


def test_simhash_fingerprints_and_removal(odd):
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 1_000] + ["To be or NOT to be, that is the question", "É é A a"]
    assert [simhash.fingerprint(t or "") % (1 << 64) for t in texts] == [_plain_fingerprint(t) for t in texts]
    kept = simhash.without_near_copies(odd)
    assert kept.columns == odd.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert None in ids and 9 in ids and 10 not in ids and 0 in ids and 1 not in ids
    assert simhash.without_near_copies(odd.limit(0)).count() == 0


def test_ids_beyond_floating_point_beside_nulls(spark, tmp_path):
    ids = [None, 2**53 + 1, 2**53 + 3, None]
    docs = spark.createDataFrame(list(zip(ids, ["a b c d", "e f g h", "e f g h", "i j k l"])), "doc_id long, text string")

    def same(df):
        return sorted((r["doc_id"] for r in df.collect()), key=str) == sorted(ids, key=str)

    assert same(class_model.score_texts(docs.coalesce(1), F.lit(False)))
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "ids"))
    assert same(token_files.read_token_files(spark, str(tmp_path / "ids")))
    prints = docs.select("doc_id", F.lit(5).cast("long").alias("fingerprint")).union(spark.createDataFrame([(None, 4)], "a long, b long"))
    assert [tuple(r) for r in simhash.near_groups(prints).collect()] == [(5, 2**53 + 1)]


def test_mix_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), ("a", "b", "c", None)[min(3, i % 10)]) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = {s: sum(1 + i % 7 for i, _, t in rows if t == s) for s in ("a", "b", "c", None)}
    weights, total = {"a": 5, "b": 2, "c": 1, None: 5}, sum(sizes.values())
    want, capped = {}, set()
    while not want or any(want[s] > 3 * sizes[s] + 1e-6 for s in want):
        capped |= {s for s in want if want[s] > 3 * sizes[s] + 1e-6}
        left = total - sum(3 * sizes[s] for s in capped)
        share = sum(weights[s] for s in sizes if s not in capped)
        want = {s: 3 * sizes[s] if s in capped else left * weights[s] / share for s in sizes}
    plan = {r["source"]: r for r in mixing.mixing_plan(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(mixing.size_in_words(F.col("text")))).collect()}
    for source in sizes:
        assert plan[source]["target"] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 14
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_mix_of_odd_rows(odd):
    assert mixing.mix(odd).columns == odd.columns and mixing.mix(odd).count() > 0
    assert mixing.mix(odd.limit(0)).count() == 0


def test_class_model_counts_and_beats_the_base(spark, odd):
    rng = np.random.default_rng(2)
    tongues = [[f"{t}{i}" for i in range(60)] for t in ("da", "ne")]
    texts = [" ".join(rng.choice(tongues[i % 2], 40)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = F.col("doc_id") % 5 == 0
    rows = class_model.score_texts(docs, held, classes=4, frequent=80).collect()
    training = [w for i, t in enumerate(texts) if i % 5 for w in [*t.split(), None]]
    counts = {w: training.count(w) for w in set(training)}
    for r in rows:
        words = [*texts[r["doc_id"]].split(), None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(training) + len(counts) + 1)) for w in words)
        assert (r["n_tokens"], r["train_tokens"]) == (41, len(training)) and r["base_score"] == pytest.approx(base)
    held_out = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    scored = class_model.score_texts(odd, F.lit(False)).collect()
    assert len(scored) == odd.count() and all(np.isfinite(r["score"]) for r in scored)
    assert all(np.isfinite(r["score"]) for r in class_model.score_texts(odd, F.lit(True)).collect())
    assert class_model.score_texts(odd.limit(0), F.lit(False)).count() == 0


def test_infrequent_words_are_exchanged_too(spark):
    rng = np.random.default_rng(12)
    kinds = [[f"{t}{i}" for i in range(100)] for t in ("a", "b")]
    texts = [" ".join(rng.choice(kinds[j % 2]) for j in range(i % 2, 40 + i % 2)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held = [r for r in class_model.score_texts(docs, F.col("doc_id") % 5 == 0, classes=2, frequent=5).collect() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held) / sum(r["n_tokens"] for r in held)
    assert gain > 0.25  # log10(2) = 0.3 if the kinds are told apart


def test_exchange_finds_alternating_classes():
    pairs = np.random.default_rng(8).integers(5, 50, (9, 9)).astype(float)  # uneven: even counts leave no first move
    pairs[:3, :3] = pairs[3:, 3:] = 0
    own = class_model.exchange_classes(pairs, 2)
    assert len(set(own[:3])) == len(set(own[3:])) == 1 and own[0] != own[3]


def test_classifiers_on_held_out_documents(spark, odd):
    rng = np.random.default_rng(4)
    plain = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(1_500):  # "grob" and "slur" stand in for insults
        good, toxic = int(i % 4 > 0), int(i % 5 == 0)
        words = [*rng.choice(plain, 40), *(["grobian", "slur"] if toxic else [])]
        rows.append((i, " ".join(w if good else w.upper() + "!!!" for w in words)))
        labels.append((i, good, toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = quality.quality_scorer(quality.fit_quality(docs, marks))
    toxic = toxicity.toxicity_scorer(toxicity.fit_toxicity(docs, marks))
    held = [r for r in docs.select("doc_id", good("text").alias("good"), toxic("text").alias("toxic")).collect()
            if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert np.mean([(r["good"] >= 0.3) == (r["doc_id"] % 4 > 0) for r in held]) > 0.97
    assert np.mean([(r["toxic"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in held]) > 0.97
    for score in (good, toxic):
        assert all(0 <= r[0] <= 1 for r in odd.select(score("text")).collect())
    none = marks.limit(0)
    assert quality.fit_quality(odd, none) is None and toxicity.fit_toxicity(odd, none) is None
    assert odd.select(quality.quality_scorer(None)("text")).distinct().first()[0] == 1
    assert odd.select(toxicity.toxicity_scorer(None)("text")).distinct().first()[0] == 0


def test_pairs_of_terms_weigh_more_than_their_parts():
    alone = [np.array([0]), np.array([1]), np.array([], int)] * 200
    bias, weights, factors = toxicity._train(alone + [np.array([0, 1])] * 200, np.array([0.0] * 600 + [1.0] * 200), 2)
    model = toxicity.FactorizationMachine({}, bias, weights, factors)
    assert model.score([0, 1]) > 0.5 > max(model.score([0]), model.score([1]), model.score([]))


PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>var a = "<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul></nav>
<div class="cookie-notice">We use cookies on this site and our partners do so as well.</div>
<div id="content">{open}<h1>The  title</h1><p>First paragraph, with a <a href=/y>link</a> &amp; more words<br>on two lines.
<p>Second one is short.<form><input><button>Send</button></form><p>Third paragraph has quite a few words as well.{close}</div>
<aside>Also read this other story.</aside><section class="comments"><p>Reader: what a long comment this is, really.</p></section>
<footer>&copy; all rights</footer></body></html>"""
MAIN = ["The title", "First paragraph, with a link & more words on two lines.", "Second one is short.",
        "Third paragraph has quite a few words as well."]


def test_main_text(spark):
    pages = [PAGE.format(open="<article>", close="</article>"), PAGE.format(open="", close=""), None, "", "plain words", "<p>a<p", "<div>" * 5_000 + "deep"]
    df = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    got = [r[0] for r in df.select(html_text.extract_text("html")).collect()]
    assert got[0] == got[1] == "\n\n".join(MAIN)
    around = PAGE.replace('id="content"', 'class="layout no-sidebar has-comments"').format(open="", close="")
    assert html_text.main_text(around) == got[0]
    assert got[2:5] == ["", "", "plain words"] and got[5].startswith("a") and got[6] == "deep"


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrapper", ['form id="page" action="/"', 'div class="layout right-sidebar"', 'form><div class="with-menu menu-open"'])
def test_wrappers_that_look_like_side_parts(wrapper, tag):
    page = PAGE.format(open=f"<{tag}>", close=f"</{tag}>").replace("<form><input><button>Send</button></form>", "<input><button>Send</button>")
    wrapped = page.replace("<body>", f"<body><{wrapper}>").replace("</body>", "</div></form></body>")
    assert html_text.main_text(wrapped) == "\n\n".join(MAIN)


LONG = "<p>" + "</p><p>".join(f"Paragraph {i} of the story has a good many words, so that its part is the densest." for i in range(6)) + "</p>"


@pytest.mark.parametrize("page, first, last", [
    ("<main><h1>A title</h1><article>{}</article></main>", "A title", None),
    ("<main><article>{}</article><article><p>Part two.</p></article></main>", None, "Part two."),
    ("<h1>A title</h1><p>It opens plainly.</p><div>{}</div>", "A title\n\nIt opens plainly.", None),
    ("<div><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><h1>A title</h1><div>{}</div></div>", "A title", None),
    ("Plain opening words.<div>{}</div>", "Plain opening words.", None)])
def test_text_beside_the_core(page, first, last):
    story = html_text.main_text(f"<article>{LONG}</article>")
    assert html_text.main_text(f"<body>{page.format(LONG)}</body>") == "\n\n".join(filter(None, [first, story, last]))


def test_lists_of_links_go_and_article_parts_stay():
    story = "Real text here, with words in it. " * 30
    part = "<div class='social-impact'><p>Floods changed the town. It took years.</p></div><p class='share'>We tell readers what we know.</p>"
    links = "<ul>" + "<li><a href=x>Some link title</a></li>" * 12 + "</ul>"
    page = f"<body><main><article><p>{story}</p>{part}</article>{links}</main></body>"
    assert html_text.main_text(page).split("\n\n") == [story.strip(), "Floods changed the town. It took years.", "We tell readers what we know."]


def test_stray_end_tags_take_time_in_proportion():
    started = time.process_time()
    html_text.main_text("<span>" * 40_000 + "</b>" * 40_000)
    assert time.process_time() - started < 10
