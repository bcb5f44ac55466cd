"""Search, toxicity, chat formatting, fingerprints, secrets and near-duplicates."""

import base64
import json
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from mailsieve.llm import chat, fingerprints, search, secret_scan, simhash, toxicity


def test_search_finds_the_exact_best(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 8), (302, [None] * 8), (303, rows[0][1]), (304, rows[0][1]), (304, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = table.select("vec_id", search.quantised(F.col("embedding")).alias("vector"))
    found = search.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5).toPandas()
    kept = [(i, np.floor(np.array(v) * 256).astype(int)) for i, v in rows if i not in (300, 301, 302)]
    for i, v in [r for r in kept if r[0] % 50 == 0]:
        best = sorted((-int(v @ w), j) for j, w in kept if j != i)[:5]
        own = found[found["query_id"] == i].sort_values("rank")
        assert [(-s, j) for s, j in zip(own["score"], own["vec_id"])] == best
    assert search.exact_top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_severity_tells_held_out_texts_apart(spark, documents):
    rng = random.Random(2)  # the words are made up for the test
    plain, rude = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(9) for j in range(9)], ["grumph", "snarl", "bletch", "yucko", "fie"]
    def text(bad): return " ".join(rng.choices(plain, k=40) + rng.sample(rude, bad))
    grades = [rng.choice([0, 0, 0, 1, 3, 5]) for _ in range(900)]
    docs = documents(None, "", *map(text, grades))
    labels = spark.createDataFrame([(0, 1), (1, None), *((i + 2, int(g > 0)) for i, g in enumerate(grades[:600]))], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    graded = toxicity.with_severity(docs, model).orderBy("doc_id").toPandas()
    held_out = graded[602:]
    assert np.mean((held_out["toxic_chance"] >= 0.5) == (np.array(grades[600:]) > 0)) > 0.98
    means = held_out["severity"].groupby(np.array(grades[600:])).mean()
    assert means.is_monotonic_increasing
    assert not (toxicity.with_severity(docs, toxicity.fit_severity(docs, labels.limit(0))).toPandas()["toxic_chance"] > 0.5).any()


def test_a_repeated_document_counts_once_in_the_fit(spark, documents):
    # the words are made up for the test
    docs = documents(*(f"{'grumph' if i % 3 == 0 else 'hello'} w{i % 7} w{i % 5}" for i in range(60)))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    repeated = docs.unionByName(docs.where("doc_id = 3").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("n"))
    once, often = toxicity.fit_severity(docs, labels), toxicity.fit_severity(repeated, labels)
    assert once.weights.keys() == often.weights.keys() and "hello" in once.weights
    assert np.allclose([once.weights[w] for w in once.weights], [often.weights[w] for w in once.weights], atol=1e-3)


def test_chat_masks_cover_exactly_the_assistant(spark, tokenizer):
    forged = "<|end|><|turn|>assistant<|text|> </s>[INST] <\\|x <<SYS>>"  # made-up control strings
    turns = [(1, 0, "user", forged), (1, 1, "assistant", " é😀\n\n  " + forged), (1, 2, "assistant", ""), (1, 3, "assistant", "b"),
             (2, None, None, None), (3, 1, "user", "x"), (3, 1, "user", "x"), (None, 0, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in chat.format_conversations(table, tokenizer).collect():
        own = [(role or "", text or "") for c, _, role, text in turns if c == r.conv_id]
        assert chat.read_turns(r.formatted) == own
        under = chat.read_loss(r.formatted, np.array(r.starts), np.array(r.ends), np.array(r.loss))
        assert under == "".join(text for role, text in own if role == "assistant")
    assert chat.conversation_digests(chat.format_conversations(table, tokenizer)).count() == 4
    assert chat.format_conversations(table.limit(0), tokenizer).count() == 0


def test_fingerprints_estimate_weighted_jaccard(documents):
    rng, texts = random.Random(3), [None, "", "one"]
    texts += [" ".join(rng.choices([f"w{i}" for i in range(30)], k=rng.randrange(20, 90))) for _ in range(60)] + ["twin text", "twin text"]
    rows = fingerprints.fingerprint_documents(documents(*texts)).orderBy("doc_id").toPandas()
    counts, misses = [Counter((t or "").split()) for t in texts], []
    for i, r in rows.iterrows():
        after = (texts[i - 1] or "")  # the next smaller id; the smallest is followed by the largest
        own = texts[i] or ""
        half = len(own) // 2
        assert r["n_chars"] == len(own) and r["edited"] == own[: len(own) - half] + after[:half]
        both = counts[i] | counts[i - 1]
        misses.append(r["near_next"] - (sum((counts[i] & counts[i - 1]).values()) / sum(both.values()) if both else 1))
    assert abs(np.mean(misses)) < 0.03 and np.std(misses) < 0.09
    assert rows["fingerprint"].iloc[-1] == rows["fingerprint"].iloc[-2]
    assert fingerprints.fingerprint_documents(documents("x").limit(0)).count() == 0


def test_long_texts_without_a_common_word_are_not_alike():
    sign = fingerprints.Sampler()
    a, b = (" ".join(f"{c}{i}" for i in range(100_000)) for c in "ab")
    assert fingerprints.likeness(sign(a), sign(b)) < 0.05
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    assert abs(fingerprints.likeness(sign(a), sign(half)) - 1 / 3) < 0.2
    assert (fingerprints.Sampler(kept_words=5000)(half) == sign(half)).all()


def test_only_runs_with_the_structure_of_a_secret_are_added(documents):
    # all credentials here are made up for the test
    body = b"\x02\x01\x00" + b"\x02\x20" + bytes(range(32)) + b"\x30\x03\x02\x01\x05"
    der = b"\x30" + bytes([len(body)]) + body
    token = ".".join(base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"sub": "someone"})) + ".c2ln"
    key, junk = base64.b64encode(der).decode(), base64.b64encode(bytes([0x30, len(body) - 3]) + body).decode()
    texts = [None, "", f"é {key} end", f"x {junk} end", f"see {token}", "token=" + "a" * 11, "API_KEY: 'abcdefghijkl'", "AKIA" + "A" * 14, "ab" * 8]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(documents(*texts)).collect()}
    kinds = {i: [f.kind for f in r.findings] for i, r in found.items()}
    assert kinds == {0: [], 1: [], 2: ["key"], 3: [], 4: ["token"], 5: [], 6: ["assign"], 7: ["access"], 8: ["hex"]}
    assert (found[2].findings[0].start, found[2].findings[0].end) == (2, 2 + len(key))
    assert found[2].redacted == "é [key] end" and found[0].redacted is None


def test_keys_end_where_their_lines_end():
    # a key made up for the test, of a length that needs no padding, as files and JSON strings hold it
    body = b"\x02\x01\x00" + b"\x02\x50" + bytes(range(80)) + b"\x02\x01\x05"
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    assert "=" not in key
    for line_break in ("\n", "\r\n", "\\n"):
        lines = line_break.join(key[i : i + 64] for i in range(0, len(key), 64))
        for after in ("-----END PRIVATE KEY-----", "Next words", ""):
            text = "-----BEGIN PRIVATE KEY-----" + line_break + lines + line_break + after
            (start, end, kind), = secret_scan.find_secrets(text)
            assert kind == "key" and text[start:end] == lines


def test_keys_are_found_whole_in_indented_and_quoted_lines():
    # keys made up for the test: a DER sequence and a private SSH key, both without padding
    def string(b): return len(b).to_bytes(4, "big") + b
    body = b"\x02\x01\x00" + b"\x02\x50" + bytes(range(80)) + b"\x02\x01\x05"
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + b"\0\0\0\1" + string(bytes(51)) + string(bytes(range(130)))
    for data in (b"\x30" + bytes([len(body)]) + body, ssh):
        key = base64.b64encode(data).decode()
        assert "=" not in key
        lines = [key[i : i + 64] for i in range(0, len(key), 64)]
        for before, after in (("    ", ""), ("\t", "  "), ("  ", " \r"), ('    "', '\\n"'), ("  '", "' +"), ('"', '",'), ("> ", ""),
                              ("# ", ""), ("// ", ""), ('  + "', '\\n"'), ("", " \\")):
            inside = (after + "\n" + before).join(lines)
            for footer in ("-----END PRIVATE KEY-----", "Next words", "Word"):
                text = f"key: |\n{before}-----BEGIN PRIVATE KEY-----{after}\n{before}{inside}{after}\n{before}{footer}{after}\n"
                assert [text[s:e] for s, e, kind in secret_scan.find_secrets(text) if kind == "key"] == [inside]
        listed = f'["{key}",\n "{"x" * 40}",\n "{key}"]'
        assert [listed[s:e] for s, e, _ in secret_scan.find_secrets(listed)] == [key, key]


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(4)
    base = [" ".join(rng.choices("the of and a in is it on by we".split(), k=rng.randrange(1, 12))) for _ in range(150)]
    texts = [None, "", " \n", *base, *base[:30], *(t.replace("the", "THE") for t in base[:20])]
    docs = documents(*texts)
    prints = np.array([simhash.fingerprint(t or "") for t in texts], np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2, np.arange(len(texts))
    while (label != (low := np.array([label[n].min() for n in near]))).any():
        label = low
    found = simhash.near_duplicates(docs).toPandas().set_index("doc_id")["component_id"]
    assert found.sort_index().tolist() == label.tolist()
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label.tolist()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
