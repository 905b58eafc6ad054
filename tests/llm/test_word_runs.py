import hashlib
import random
import re

import numpy as np
import pytest

from linesmith.llm.word_runs import run_report, with_word_runs, word_runs


def plain_runs(words, least_length=6, least_periods=4):
    """Try every period at every place."""
    found = {}
    for q in range(1, len(words) // least_periods + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            start, length = begin - q, i - begin + q
            if length >= max(least_length, least_periods * q):
                found.setdefault((start, length), q)  # a longer period of the same stretch is no run of its own
            i = max(i, begin) + 1
    return sorted((s, q, n) for (s, n), q in found.items())


def collapsed(words, runs):
    dropped = {i for s, q, n in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(rng):
    """Made-up word lists with runs inside runs, side by side and across each other."""
    out = []
    for _ in range(rng.randrange(6)):
        root = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        out += root * rng.randrange(1, 7) + root[: rng.randrange(len(root))]
        if rng.random() < 0.3:
            out = out * rng.randrange(1, 6)
    return out[:400]


def test_runs_equal_brute_force():
    rng = random.Random(11)
    texts = [repetitive(rng) for _ in range(500)]
    start = np.append(0, np.cumsum([len(t) for t in texts]))
    found = word_runs(np.array([ord(w) for t in texts for w in t]), start)
    got = [[] for _ in texts]
    for begin, length, period in found.tolist():
        i = int(np.searchsorted(start, begin, side="right")) - 1
        got[i].append((begin - int(start[i]), period, length))
    wanted = [plain_runs(t) for t in texts]
    assert got == wanted
    assert sum(len(w) > 2 for w in wanted) > 50


def test_other_limits():
    rng = random.Random(12)
    for _ in range(200):
        words = repetitive(rng)
        found = word_runs(np.array([ord(w) for w in words], np.int64), np.array([0, len(words)]), 9, 3)
        assert [(s, q, n) for s, n, q in found.tolist()] == plain_runs(words, 9, 3)
    with pytest.raises(ValueError):
        word_runs(np.zeros(4, np.int64), np.array([0, 4]), 6, 2)


def test_long_repetitions_take_no_square_of_the_length():
    n = 400_000
    found = word_runs(np.zeros(n, np.int64), np.array([0, n]))
    assert found.tolist() == [[0, n, 1]]


def test_report_equals_plain_python(spark):
    rng = random.Random(13)
    blanks = [" ", "  ", "\n", "\t ", "\r\n"]
    texts = [None, "", " \n"] + ["".join(w + rng.choice(blanks) for w in repetitive(rng)) for _ in range(80)]
    rows = run_report(spark.createDataFrame(list(enumerate(texts)), "id long, body string"), id_column="id", text_column="body").collect()
    assert len(rows) == len(texts)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = plain_runs(words)
        best = min(runs, key=lambda x: (-x[2] / x[1], x[0], x[1]), default=None)
        strongest = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *strongest)
        assert r.runs_sha256 == digest("".join(f"{s},{n},{q}\n" for s, q, n in runs))
        assert r.collapsed_sha256 == digest(collapsed(words, runs))


def test_odd_rows_and_empty_tables(odd_docs, no_docs):
    found = with_word_runs(odd_docs)
    assert found.columns == [*odd_docs.columns, "word_runs", "collapsed"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert all(r.collapsed == " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.word_runs == [] for r in rows)
    assert with_word_runs(no_docs).count() == 0
