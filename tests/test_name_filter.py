"""The compact filter of listed names, read as its users read it."""

import struct

from xxhash import xxh64_intdigest

from mailsieve.operators import screen
from mailsieve.plans import jobs


def _held(content: bytes, name: str) -> bool:
    """Look a name up in a filter file by the rule that its format states."""
    places = int.from_bytes(content[:8], "big")
    words = struct.unpack(f">{len(content) // 8 - 1}Q", content[8:])
    h = xxh64_intdigest(name.encode(), 42)
    block, first, step = (h >> 30) % (len(words) // 512), h & 32767, h >> 15 & 32767 | 1
    at = [(first + i * step) & 32767 for i in range(places)]
    return all(words[block * 512 + p // 64] >> p % 64 & 1 for p in at)


def test_an_empty_list_matches_nothing(spark):
    signups = spark.createDataFrame([("1", None, "s", "a@b.example"), ("2", None, "s", "nobody")],
                                    "signup_id string, ts timestamp, site string, email string")
    got = screen.bloom_screen(signups, spark.createDataFrame([], "domain string"))
    assert {tuple(r) for r in got.collect()} == {("1", False), ("2", None)}


def test_published_filter_holds_the_latest_names(spark, data_dir, tmp_path):
    blocks = jobs.publish_name_filter(spark, data_dir, str(tmp_path)).collect()
    content = (tmp_path / "filter" / "names.filter").read_bytes()
    assert len(content) == 8 + 4096 * len(blocks)
    assert sum(r.set_bits for r in blocks) == int.from_bytes(content[8:], "big").bit_count()
    last = jobs.build_normal_list(spark, data_dir).where("kind = 'domain'")
    latest = max(r.run_id for r in last.select("run_id").distinct().collect())
    assert all(_held(content, r.value) for r in last.where(last.run_id == latest).collect())
