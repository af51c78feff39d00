"""The corpus pipeline on a small folder: what each of its stages takes out, changes and keeps."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tradewind.llm.byte_bpe import ByteEncoder
from tradewind.session import checkpoint_root

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_decides_and_the_rest_stays(spark, scratch, monkeypatch):
    monkeypatch.setenv("PSEUDONYM_KEY", "made-up secret")
    pick = random.Random(1)
    word = lambda: "".join(pick.choice(["ba", "lo", "mi", "ne", "ru", "ta"]) for _ in range(pick.randrange(2, 5)))
    prose = lambda n: " ".join(word() for _ in range(n))
    # The insult and the address are made up for the test.
    texts = {i: f"{prose(20)}. {prose(5)} {'grozzik' if i % 4 == 0 else ''} {prose(9)}." for i in range(400)}
    passage, long = prose(30), prose(200)
    texts |= {500: long, 501: f"{long} end", 502: long, 510: f"{prose(20)} {passage} {prose(20)}", 520: f"{prose(30)} ann@mail.example.com", 530: "", 531: None, 532: "ok"}
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept, docs = [], spark.read.parquet(f"{scratch}/documents.parquet")
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/stage{at}")
        docs = spark.read.parquet(f"{scratch}/stage{at}")
        assert docs.columns == before or at == 4
        kept.append({r.doc_id: r for r in docs.collect()})
    everyone = set(texts)
    assert everyone - set(kept[0]) == {i for i in range(400) if i % 4 == 0}
    assert set(kept[0]) - set(kept[1]) == {501, 502}
    assert set(kept[1]) - set(kept[2]) == {510}
    assert set(kept[2]) == set(kept[3]) == set(kept[4])
    changed = {i for i, r in kept[3].items() if r.text != texts[i]}
    assert changed == {520} and re.fullmatch(r".* [a-z]{3}@[a-z]{4}\.[a-z]{7}\.[a-z]{3}", kept[3][520].text)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        decode = ByteEncoder(file.read()).decode
    assert all(decode(bytes(r.token_ids)).decode() == (kept[3][i].text or "") and r.n_tokens == len(np.frombuffer(r.token_ids, "<u4")) for i, r in kept[4].items())

    folder = checkpoint_root(spark).removeprefix("file:")
    there = set(os.listdir(folder))
    whole = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id: bytes(r.token_ids) for r in whole.collect()} == {i: bytes(r.token_ids) for i, r in kept[4].items()}
    assert sum(name.startswith("corpus-") for name in set(os.listdir(folder)) - there) == 1
