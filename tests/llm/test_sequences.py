"""Token files: an exact round trip against encoding each text by itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rows import ODD, documents, prose
from voltide.llm import sequences


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, path):
    rng = random.Random(4)
    odd = ["It's 12,5 o'clock... a.b, C# #1 <|endoftext|> ok", "ÉCOLE école, naïve. Straße. İstanbul K.", "a\tb\x0bc\r\n d e  f.,", "日本語 text. ½"]
    rows = [*ODD, *enumerate([*odd, *[prose(rng, rng.randrange(3000)) for _ in range(40)]], 10)]
    tokenizer = Tokenizer.from_file(path)
    plain = []
    for key, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        plain.append((key, len(ids), zlib.crc32(ids.tobytes())))
    found = sorted(sequences.round_trip(documents(spark, rows), path, 2).collect(), key=lambda r: r.start)
    assert sorted((str(k), n, c) for k, n, c in plain) == sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found)
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    keys = [r.doc_id for r in found if r.doc_id is not None]
    assert keys == sorted(keys) and found[0].doc_id is None


def test_sequences_are_views_of_the_file(path, tmp_path):
    import pyarrow as pa

    file = tmp_path / "x.arrow"
    with pa.OSFile(str(file), "wb") as sink:
        writer = sequences.SequenceWriter(sink, np.dtype("<u2"), pa.int64(), length=8)
        ids = np.arange(8 * 256 * 2 + 5, dtype="<u2")
        writer.add(1, ids[:3].tobytes())
        writer.add(2, ids[3:].tobytes())
        writer.close()
    batches = list(sequences.read_batches(file.as_uri()))
    assert [b.num_rows for b in batches] == [256, 256, 1]
    row, mask = sequences.sequence(batches, 300)
    assert row.tolist() == ids[2400:2408].tolist() and not row.flags.owndata and mask.true_count == 8
    assert sequences.sequence(batches, 512)[1].to_pylist() == [True] * 5 + [False] * 3


def test_no_documents(spark, path):
    assert sequences.round_trip(documents(spark, ODD).limit(0), path, 2).count() == 0
