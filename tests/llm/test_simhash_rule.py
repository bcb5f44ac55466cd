import random

import pytest
from xxhash import xxh64_intdigest

from mailsieve.llm import simhash
from mailsieve.llm.simhash import SEED, fingerprint


@pytest.mark.parametrize("words_at_once", [1, 7, simhash.SLICE])
def test_fingerprint_follows_its_definition(monkeypatch, words_at_once):
    monkeypatch.setattr(simhash, "SLICE", words_at_once)
    rng = random.Random(8)
    for n in [0, 1, 2, 3, 4, 5, 254, 258, 600, *[rng.randint(1, 40) for _ in range(300)]]:
        words = ["".join(rng.choices("AbÉ😀1", k=rng.randint(1, 3))) for _ in range(n)]
        text = "".join(w + rng.choice([" ", "\n\t", "\x0b", "\x0c\r"]) for w in words)
        lower = [w.translate({65: 97}) for w in words]
        shingles = [" ".join(lower[i : i + 3]) for i in range(max(1, n - 2))] if n else []
        hashes = [xxh64_intdigest(s.encode(), SEED) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
