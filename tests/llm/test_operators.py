"""The corpus operators against brute-force versions on small made-up rows, odd ones included."""
import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import tillpoint.llm.near_duplicates as near_duplicates_module
from tillpoint.llm.chats import maximal_chats
from tillpoint.llm.contamination import contained_items
from tillpoint.llm.context_tree import score_texts
from tillpoint.llm.hamming import nearest_codes, sign_codes
from tillpoint.llm.jobs import document_secrets
from tillpoint.llm.languages import identify, learn
from tillpoint.llm.mixing import mix_sources
from tillpoint.llm.near_duplicates import near_duplicates
from tillpoint.llm.secrets import KINDS, redact, scan_secrets, span_list
from tillpoint.llm.token_counts import document_lengths

DOC = "doc_id long, text string, lang string, source string"


def words(text):
    return (text or "").encode().lower().split()


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, edited copies, chains of edits and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    hub = rng.choices(vocabulary, k=90)
    for _ in range(40):  # each differs from the hub in one place, so pairs of them fall short
        edited = list(hub)
        edited[rng.randrange(90)] = "changed"
        out.append("  ".join(edited))
    out += [" ".join(hub)] + [out[3].upper().replace("É", "é"), out[3] + "\n", None, "", " \t\n", "one", "One", "\x85 one\xa0"] * 2
    rng.shuffle(out)
    return out


def components(texts, percent=85):
    sets, part = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((part[i], part[j]))
                part = [a if p == b else p for p in part]
    return part


@pytest.mark.parametrize("block", [1_000, 7])
def test_near_duplicates(spark, texts, block):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates(docs, block=block).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_texts_of_one_template_meet_in_bounded_groups(spark, monkeypatch):
    """Made-up texts with a common frame: most are similar to none, two groups are copies."""
    frame, block = [f"f{i}" for i in range(60)], 20
    own = [[f"{g}x{i}" for i in range(12)] for g in [*range(120), *[200] * 60, *[300] * 60]]
    texts = [" ".join(frame + x + [f"end{i}"]) for i, x in enumerate(own)]
    compare = near_duplicates_module._across_blocks

    def bounded(percent):
        def run(rows):
            assert len(rows) <= 4 * block, len(rows)
            return compare(percent)(rows)
        return run

    monkeypatch.setattr(near_duplicates_module, "_across_blocks", bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, block=block).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts)


def test_near_duplicates_of_rows_without_id_and_of_nothing(spark):
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in rows.collect()) == [
        (0, None, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_contained_items(spark, texts):
    rng = random.Random(2)
    items = []
    for t in texts[:40]:
        w = (t or "").split()
        cut = w[5:5 + rng.randint(5, 40)]
        if len(cut) > 12:
            cut[-2] = "other"
        items.append(" ".join(cut))
    items += [None, "", "one"]
    docs = [(i, t + " end of it" if t and i % 2 else t) for i, t in enumerate(texts)] + [(None, texts[0])]
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    want = {(d, i) for d, t in docs if d is not None for i, x in enumerate(items)
            if shingles(x) and len(shingles(x) & shingles(t)) >= 0.8 * len(shingles(x)) - 1e-9}
    assert {(r["doc_id"], r["item_id"]) for r in found} == want and len(found) == len(want)


def brute_spans(text):
    text, out = text or "", []
    for m in re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 8:
            out.append((m.start(), 0, m.end()))
    for k, pattern, least in ((1, "AKIA[A-Z0-9]+", 16), (2, "[0-9a-f]+", 32)):
        out += [(m.start(), k, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_secrets(spark):
    # made-up credentials for this test; none is real
    value, shared = "Zx9" + "kQ7w" * 6, "Ab1" + "cD2e" * 6
    texts = [f"é𝄞 password: '{value}' x", "token:secret:longvalue123 api_key=short", "AKIA" + "A1" * 6 + " AKIA123",
             "0123456789abcdef" * 3 + "g" + "ab" * 20, f"see {value} here", None, "", "TOKEN = abcdefgh,secret=12345678",
             f"{shared}", f"a {shared}", f"b {shared}", "password=" * 5 + "endofit99"]
    docs = spark.createDataFrame([(i, t, None, f"s{i}") for i, t in enumerate(texts)], DOC)
    found = scan_secrets(docs).withColumn("all", span_list(F.col("spans"))).withColumn(
        "base", span_list(F.filter("spans", lambda s: s["kind"] < 3)))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["base"] for i in range(len(texts))] == [brute_spans(t) for t in texts]
    assert rows[4]["all"] == f"key:4:{4 + len(value)}"  # known to two owners only
    assert rows[8]["all"] == rows[9]["all"] == ""  # three owners share it: an example
    clean = found.join(docs, "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t"))
    clean = {r["doc_id"]: r["t"] for r in clean.collect()}
    assert clean[0] == "é𝄞 [secret]' x" and clean[4] == "see [secret] here" and clean[8] == shared


def test_secret_counts_by_kind(spark, tmp_path):
    # made-up credentials for this test; none is real
    key, digits = "AKIA" + "B2" * 7, "0a" * 20
    texts = [f"{digits} {digits} token=longvalue1", f"{key} {digits}", f"token=longvalue1 {key} {key} {key}", "none", None]
    spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOC).write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_secrets(spark, str(tmp_path)).collect():
        spans = brute_spans(texts[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [spans.count(f"{k}:") for k in KINDS[:3]]
        assert r["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def test_texts_full_of_secrets(spark):
    """A made-up text with 100,000 assignments, and rows with columns named like the result."""
    parts = [f"é token={i:08d} " for i in range(100_000)]
    docs = spark.createDataFrame([(1, "".join(parts), "kept", 5), (2, None, "too", 6)], "doc_id long, text string, spans string, _row int")
    found = scan_secrets(docs, owner="doc_id", repository="doc_id", keep=docs.columns)
    clean = found.select("doc_id", "spans", "_row", F.size("_spans").alias("n"), redact(F.col("text"), F.col("_spans")).alias("t"))
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert (rows[1]["n"], rows[1]["spans"], rows[1]["_row"]) == (100_000, "kept", 5)
    assert rows[1]["t"] == "é [secret] " * 100_000
    assert (rows[2]["n"], rows[2]["spans"], rows[2]["t"]) == (0, "too", None)


def test_key_spans_give_way_to_others(spark):
    # made-up credentials for this test; none is real
    long = "Qx7" + "mZ4p" * 5
    texts = [f"{long}/password=longvalue12 {long}", f"{long}{'0a' * 16}Z", f"{'0a' * 16}Z{long} {long}9", f"token={long} x{long}"]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOC)
    for r in scan_secrets(docs, keep=["doc_id", "text"]).collect():
        base = [s for s in r["spans"] if s["kind"] < 3]
        keys = [m.span() for m in re.finditer(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", r["text"])]
        want = [k for k in keys if all(b["end"] <= k[0] or b["start"] >= k[1] for b in base)]
        assert base and [(s["start"], s["end"]) for s in r["spans"] if s["kind"] == 3] == want


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    docs = [(i, "w " * rng.randint(0, 30), None, rng.choice(["a", "b", "b", "b", "c", "é", None])) for i in range(600)]
    docs += [(600, None, None, "empty"), (600, None, None, "empty"), (None, "x y", None, "a")]
    rows = mix_sources(spark.createDataFrame(docs, DOC)).collect()
    assert len(rows) == len(docs)
    size, target, taken = Counter(), {}, Counter()
    for r in rows:
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and all(0 <= t < 1 for t in r["times"])
        assert len(r["times"]) == (0 if not r["taken"] else math.ceil(r["taken"] / r["size"]))
    assert all(r["source_size"] == size[r["source"]] for r in rows)
    # plain water filling
    names = sorted((s for s in size if s is not None), key=str) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    want, left = {s: 0.0 for s in names}, 1.5 * sum(size.values())
    while left > 1e-6:
        free = [s for s in names if want[s] < 2 * size[s] - 1e-9]
        total = sum(weight[s] for s in free)
        added = {s: min(left * weight[s] / total, 2 * size[s] - want[s]) for s in free}
        for s, n in added.items():
            want[s] += n
        left -= sum(added.values())
    for s in names:
        assert target[s] == pytest.approx(want[s], abs=1e-3)
        assert abs(taken[s] - want[s]) <= 1


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi", "ti"], "bb": ["shre", "ung", "ei", "ten"]}
    text = lambda l: " ".join("".join(rng.choices(parts[l], k=rng.randint(1, 4))) for _ in range(12))
    rows = [(i, text(l), l, None) for i, l in enumerate(["aa", "bb"] * 60)]
    model = learn(spark.createDataFrame(rows[:80] + [(None, "ka", None, None), (3, None, "aa", None)], DOC))
    odd = [(900, None, "aa", None), (901, "12 ½ !?", "aa", None), (902, "", None, None)]
    got = {r["doc_id"]: r for r in identify(spark.createDataFrame(rows[80:] + odd, DOC), model).collect()}
    assert sum(got[i]["lang_pred"] == l for i, _, l, _ in rows[80:]) >= 39
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = learn(spark.createDataFrame([], DOC))
    assert identify(spark.createDataFrame(rows[:1], DOC), nothing).first()["lang_pred"] == "und"
    wordless = learn(spark.createDataFrame([(1, "12", "aa", None)], DOC))
    assert identify(spark.createDataFrame(odd, DOC), wordless).where("lang_pred = 'und'").count() == 3


def test_every_word_of_the_sample_counts(spark):
    """Scores equal a plain version with one count added, for words seen once and for unseen ones."""
    taught = [("aa", "solo pa pa"), ("bb", "pa unus pau"), ("cc", "zu")]
    model = learn(spark.createDataFrame([(i, t, l, None) for i, (l, t) in enumerate(taught)], DOC))
    counts = {l: Counter(t.split()) for l, t in taught}
    grams = {l: Counter(f"<{w}>"[i:i + n] for w in t.split() for n in range(1, 6) for i in range(len(w) + 3 - n))
             for l, t in taught}

    def log(table, of, lang):
        alike = {g for c in table.values() for g in c if table is counts or len(g) == len(of)}
        return math.log((table[lang][of] + 1) / sum(table[lang][g] + 1 for g in alike))

    def plain(word, lang):
        if any(word in c for c in counts.values()):
            return log(counts, word, lang)
        for n in range(5, 0, -1):
            found = [g for i in range(len(word) + 3 - n) if any((g := f"<{word}>"[i:i + n]) in c for c in grams.values())]
            if found:
                return sum(log(grams, g, lang) for g in found) / len(found)
        return 0.0

    texts = ["solo", "unus pa", "solos", "paus zuz", "zu 1 zu"]
    for r in identify(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOC), model).collect():
        total = {l: sum(plain(w, l) for w in r["text"].split() if w.isalpha()) for l in counts}
        best = max(total, key=total.get)
        assert r["lang_pred"] == best
        assert r["score"] == pytest.approx(1 / sum(math.exp(x - total[best]) for x in total.values()), rel=1e-5)


def test_word_scores_and_code_lengths(spark, texts):
    rows = [(i, t, i % 5 != 0) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    counts = Counter(w for _, t, train in rows if train for w in [*words(t), "end"])
    total, distinct = sum(counts.values()), len(counts)
    for i, t, _ in rows:
        tokens = [*words(t), "end"]
        assert found[i]["n_tokens"] == len(tokens) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert found[i]["base_score"] == pytest.approx(
            sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert found[i]["score"] < 0
    held = [found[i]["score"] / (len((t or "").encode()) + 1) for i, t, train in rows if not train and t and len(t) > 50]
    assert np.mean(held) > -math.log10(12)  # far fewer choices for each byte than 256


def test_score_keeps_up_with_the_word_model(spark, texts):
    """Also where few texts teach how words are spelled."""
    rows = [(i, t, i % 2 == 0) for i, t in enumerate(texts[:30])]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()
    assert len(found) == len(rows)
    assert all(math.isfinite(r["score"]) and r["score"] > r["base_score"] - 0.5 for r in found)


def test_context_tree_is_a_distribution():
    from tillpoint.llm.context_tree import Trunk, context_codes, price_codes, weigh_branches
    data = np.frombuffer(b"the tree then the three", np.uint8)
    seen, n = np.unique(context_codes(data, np.array([0, 4, len(data)]))[0].astype(np.int64), return_counts=True)
    contexts = np.unique(np.r_[seen >> 8, seen[3] >> 8 ^ 1, seen[3] >> 8 ^ 1 << 16, 0x7A7A7A7A7A])  # some never seen
    codes = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = np.zeros(len(codes))
    counts[np.searchsorted(codes, seen)] = n
    short, at = np.unique(codes >> 32 << 8 | codes & 255, return_inverse=True)
    trunk = Trunk(short, np.bincount(at, counts), *weigh_branches(codes, counts))
    chances = 10 ** price_codes(codes, counts, trunk).reshape(-1, 256)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    assert np.all(chances.ravel()[counts > 0] > 1 / 256)


def test_nearest_codes(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 64))
    vectors = [(centres[i % 12] + rng.normal(size=64) * 0.7).tolist() for i in range(300)]
    vectors += [vectors[0]] * 40
    rows = [(i, v) for i, v in enumerate(vectors)] + [(None, vectors[0]), (999, None)]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    got = defaultdict(list)
    for r in nearest_codes(codes, codes.where("id % 50 = 0"), k=5).collect():
        got[r["query_id"]].append((r["rank"], r["distance"], r["id"]))
    signs = np.array(vectors) > 0
    for q in range(0, len(vectors), 50):
        far = sorted((int((signs[q] != s).sum()), i) for i, s in enumerate(signs) if i != q)[:5]
        assert [(d, i) for _, d, i in sorted(got[q])] == far


def test_token_files_round_trip(spark):
    rng = random.Random(7)
    docs = [[rng.randrange(9) for _ in range(rng.choice([0, 1, 5, 40]))] for _ in range(80)]
    flat = [t for d in docs for t in [*d, 9]] + [1, 2]
    cuts = sorted(rng.sample(range(len(flat)), 25))
    blocks = [("f", n, np.array(flat[a:b], "<u2").tobytes()) for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(flat)]))]
    rows = blocks + [blocks[3], ("g", 0, None), (None, 1, b"\x09\x00"), ("h", 0, b"\x09\x00")]
    rng.shuffle(rows)
    got = document_lengths(spark.createDataFrame(rows, "file string, block long, tokens binary"), 9)
    found = sorted((r["file"], r["first_token"], r["n_tokens"], r["closed"]) for r in got.collect())
    want, at = [], 0
    for d in docs:
        want.append(("f", at, len(d), True))
        at += len(d) + 1
    assert found == [*want, ("f", at, 2, False), ("h", 0, 0, True)]


def test_longest_chats_stay(spark):
    # made-up chat turns
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "x")]
    logs = {1: turns[:1], 2: turns[:3], 3: turns, 4: turns, 5: [("user", "hi"), ("assistant", "no")], 6: [("user", "")],
            7: [("u", str(i)) for i in range(2500)], 8: [("u", str(i)) for i in range(1200)]}
    rows = [(c, i, r, t) for c, ts in logs.items() for i, (r, t) in enumerate(ts)] + [(1, 0, "user", "hi"), (None, 0, "a", "b")]
    found = maximal_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r["conv_id"], r["part"], r["n_turns"]) for r in found) == [
        (3, 0, 4), (5, 0, 2), (6, 0, 1), (7, 0, 1000), (7, 1, 1000), (7, 2, 500)]
    three = next(r["text"] for r in found if r["conv_id"] == 3)
    assert three.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n")
