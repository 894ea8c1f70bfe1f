"""Python workers outlive their tasks, and an executor has several."""

import os
import resource
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from tallyrate.llm.packing import _Encoder


def _vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _peak_mb() -> float:
    return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss / 1024


def _growth(count: int) -> float:
    encoder = _Encoder(_vocabulary())
    encoder.look_up([" warm"] * 10_000)
    parts = [f" part{k}" for k in range(count)]
    before = _peak_mb()
    encoder.look_up(parts)
    return _peak_mb() - before


def test_tokenising_many_parts_takes_little_memory():
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        assert pool.submit(_growth, 200_000).result() < 60


def test_parts_keep_their_order_across_lots():
    encoder = _Encoder(_vocabulary())
    parts = [f" part{k}" for k in range(10_000)]
    ids, size = encoder.look_up(parts)
    alone = [encoder.tokenizer.encode(p, add_special_tokens=False).ids for p in parts]
    assert ids.tolist() == [i for x in alone for i in x]
    assert size.tolist() == [len(x) for x in alone]
