"""The corpus pipeline from odd documents to sequences, and the folds and limits of the scoring jobs."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from saleshouse.llm import jobs


def test_all_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdeiklnorst") for _ in range(rng.randint(3, 8))) for _ in range(2000)]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, copied, personal = some(60), some(80), some(40)
    # Made-up texts: clean ones, copies, a shared passage, an invented phone number, junk and odd rows.
    texts = [some(70), copied, copied, f"{some(50)} {passage}", f"{some(50)} {passage}", f"{personal} call 555-201-3344 {some(30)}", "# $ % " * 30, None, "", "two words"]
    rows = [(i, t, "en", "src", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert len(set(os.listdir(shared)) - before) == 1
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    ids = {}
    for r in pieces:
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["token_ids"], "<u4").tolist())
    found = {i: tokenizer.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()}
    assert set(found) == {0, 1, 3, 4, 5} and found[0] == texts[0] and found[1] == copied and found[3] == texts[3]
    assert passage not in found[4] and found[4].split() == texts[4].split()[:50]
    assert found[5].startswith(personal) and "555-201-3344" not in found[5]


@pytest.mark.parametrize("job, folds, fold, limit", [(jobs.quality_scores, 4, 2, 0.7), (jobs.toxicity_scores, 5, 0, 0.5)])
def test_scores_hold_their_folds_and_limits(spark, tiny, job, folds, fold, limit):
    rows = job(spark, tiny).collect()
    assert len(rows) == jobs.read(spark, tiny, "documents").count()
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit)
