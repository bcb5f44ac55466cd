import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from mailsieve.llm import alignment


@pytest.fixture(scope="module")
def sides(tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return lambda: (alignment.byte_level(tokenizer), alignment.sentence_pieces(model))


def test_documents_are_aligned_byte_by_byte(spark, documents, sides):
    # texts made up to contain control strings, odd white space, signs of several bytes and a piece's own space mark
    texts = [None, "", " ", "Unbelievable tokenization, naïve café 😀😀!\n\n  x", "<s>a</s><|endoftext|><0x41>", "a▁b", "tabs\t\tand\r\nnul\0",
             "the the the cat", "the the the cat", "ﬁne ½ Å", "word " * 3000]
    docs = documents(*texts)
    found = {r.doc_id: r for r in alignment.align_documents(docs.repartition(3), sides).collect()}
    left, right = sides()
    pieces = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    links, groups, ids = {}, {}, {}
    for i, text in enumerate(texts):
        links[i], groups[i], ids[i] = [], [], ([], [])
        if not text:
            continue
        a, b = left.encode([" " + text])[0].tolist(), pieces.encode(text)
        if any(b"".join(s.tokens[t] for t in own) != (" " + text).encode() for s, own in ((left, a), (right, b))):
            continue
        ids[i], own_a, own_b, at_a, at_b, rest_b = (a, b), [], [], 0, 0, iter(b)
        for t in a:
            own_a.append(t)
            at_a += len(left.tokens[t])
            while at_b < at_a:
                own_b.append(next(rest_b))
                at_b += len(right.tokens[own_b[-1]])
            if at_a == at_b:
                links[i].append((own_a[-1], own_b[-1]))
                groups[i].append(",".join(map(str, own_a)) + "|" + ",".join(map(str, own_b)))
                own_a, own_b = [], []
    counts = Counter(p for own in links.values() for p in own)
    top = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert not ids[5][0] and ids[4][0] and ids[6][0]
    for i in range(len(texts)):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids[i][0]), len(ids[i][1]), len(groups[i]), len(links[i]))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == top[p[1]] for p in links[i]), sum(counts[p] for p in links[i]))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "")
    assert alignment.align_documents(docs.limit(0), sides).count() == 0


def test_every_key_has_its_own_place():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 20_000).astype(np.uint64)
    places = alignment.PairHash(keys)
    assert sorted(places(np.unique(keys))) == list(range(len(np.unique(keys))))
    with pytest.raises(KeyError):
        places(np.array([12345], np.uint64))
