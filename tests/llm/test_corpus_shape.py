"""Mixing, packing, sharding and token files."""

import random
from array import array
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mailsieve.llm import mixing, packing, sharding
from mailsieve.llm.common import gapless
from mailsieve.llm.token_files import count_tokens
from mailsieve.llm.tokens import Encoder


def test_mix_meets_its_targets_and_repeats_whole_documents(documents):
    rng = random.Random(1)
    docs = documents(None, "", *(" ".join(["word"] * rng.randrange(1, 60)) for _ in range(400)))
    rates = {r.source: r for r in mixing.source_rates(mixing.weighed(docs)).collect()}
    total = sum(r.source_size for r in rates.values())
    assert [round(rates[s].target / total * 6, 6) for s in ("a", "b", None)] == [1, 2, 3]
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = defaultdict(int)
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    assert all(abs(taken[s] - r.target) < 0.05 * r.target for s, r in rates.items())
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)


def test_targets_stop_at_the_cap_and_pass_the_rest_on(spark, documents):
    sizes = spark.createDataFrame([(1, "a", 1000, 1), (2, "b", 10, 2), (3, None, 10, 3)],
                                  "doc_id long, source string, size long, key long")
    assert {r.source: round(r.target, 6) for r in mixing.source_rates(sizes).collect()} == {"a": 960, "b": 30, None: 30}
    assert mixing.mix_sources(documents(None, "")).count() == 0
    assert mixing.mix_sources(documents("x").limit(0)).count() == 0


def test_encoder_gives_the_ids_of_the_tokenizers_library(tokenizer):
    theirs, ours, rng = Tokenizer.from_str(tokenizer), Encoder(tokenizer), random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("ab' ,\n\t\ré   'sll<9") for _ in range(rng.randrange(14)))
        assert list(ours(text)) == theirs.encode(text, add_special_tokens=False).ids
        text += "<|endoftext|> a"
        assert list(ours(text)) == theirs.encode(text, add_special_tokens=False).ids
    assert 50256 not in Encoder(tokenizer, special=False)("<|endoftext|>")


def test_closest_fill_is_the_best_subset():
    rng = random.Random(3)
    for _ in range(300):
        counts = [(n, rng.randrange(1, 4)) for n in rng.sample(range(1, 40), 5)]
        room, sums = rng.randrange(60), {0}
        for n, times in counts:
            sums = {s + n * k for s in sums for k in range(times + 1)}
        taken = packing.closest_fill(counts, room)
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)
        assert all(k <= dict(counts)[n] for n, k in taken.items())


def test_packed_pieces_rebuild_every_document(documents, tokenizer):
    rng = random.Random(4)
    texts = [None, "", "same", "same", "long " * 900, *("ab c\n" * rng.randrange(1, 60) for _ in range(80))]
    pieces = packing.pack_documents(documents(*texts), tokenizer, capacity=64).toPandas()
    encode = Encoder(tokenizer)
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*encode(texts[doc_id] or ""), 1] and (own["doc_tokens"] == len(ids)).all()
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, window in pieces.groupby("sequence_id"):
        window, size = window.sort_values("offset"), window["length"].sum()
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]]
        assert size <= 64 and size & (size - 1) == 0
    assert packing.pack_documents(documents("x").limit(0), tokenizer).count() == 0


def test_shards_hold_equal_bytes_though_a_third_are_copies(documents):
    rng = random.Random(5)
    docs = documents(None, "", *("x" * (50 if i % 3 else rng.randrange(1, 200)) for i in range(3000)))
    dims = sharding.metadata_dimensions()
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                       *[c.alias(n) for n, c in dims.items()])
    placed = sharding.kd_shards(rows, list(dims), "size", 7, F.xxhash64("doc_id"))
    out = gapless(placed, "shard", ["doc_id", "size"], "slot", 3002).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 3002 and len(sizes) == 7 and sizes.max() - sizes.min() < 600
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in out.groupby("shard"))
    assert sharding.kd_shards(rows.limit(0), list(dims), "size", 7, F.xxhash64("doc_id")).count() == 0


def test_documents_are_counted_across_blocks(spark, tmp_path):
    rng, want = random.Random(6), {}
    files = {"ends.bin": [3, 0, 5, 9], "open.bin": [7, 0, 30], "one.bin": [40], "none.bin": []}
    for name, lengths in files.items():
        ids = array("H", [x for n in lengths for x in [*(rng.randrange(2, 60000) for _ in range(n)), 1]])
        if name == "open.bin":
            ids.pop()  # made up for the test: the last document isn't closed
        (tmp_path / name).write_bytes(ids.tobytes())
        want |= {(name, i): n for i, n in enumerate(lengths)}
    found = count_tokens(spark, str(tmp_path), end_id=1, block_bytes=8).collect()
    assert {(r.file.rsplit("/", 1)[-1], r.document): r.n_tokens for r in found} == want


def test_token_files_may_exceed_one_binary_value(spark, tmp_path):
    size = (1 << 31) + 64
    with open(tmp_path / "large file.bin", "wb") as f:  # zeros that take no disk space, and two end ids
        f.truncate(size)
        for at in (10, size - 8):
            f.seek(at)
            f.write(b"\1\0")
    found = count_tokens(spark, str(tmp_path), end_id=1).orderBy("document").collect()
    assert [r.n_tokens for r in found] == [5, (size - 8) // 2 - 6, 3]
