"""Runs against a search that tries every period at every place."""

import random

import pyarrow as pa
import pytest

from adfunnel.llm.periodic import collapse_periodic_runs, find_runs
from adfunnel.llm.words import Words


def slow_runs(words: list[str], min_words: int = 6, min_times: int = 4) -> list[tuple]:
    found = []
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            inside = range(i, j)
            smaller = any(all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q)) if inside else True
            if inside and not smaller and j + q - i >= max(min_words, min_times * q):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def slow_collapse(words: list[str]) -> str:
    gone = {i for start, length, q in slow_runs(words) for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[list[str]]:
    """Random words of small vocabularies, with stretches repeated many times."""
    rng = random.Random(5)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.choice([3, 30, 90]):
            unit = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17]))]
            words += (unit * 9)[:rng.randint(1, 7 * len(unit))]
        texts.append(words)
    return texts


@pytest.mark.parametrize("min_times", [3, 4])
def test_runs_equal_a_slow_search(min_times):
    texts = made_up_texts()
    got = find_runs(Words(pa.array([" ".join(t) for t in texts])), min_times=min_times).tolist()
    assert got == [[i, *run] for i, t in enumerate(texts) for run in slow_runs(t, min_times=min_times)]
    assert len(got) > 100


def test_texts_are_collapsed(spark, docs):
    texts = [" ".join(t) for t in made_up_texts()[:40]] + ["", None, " \n ", "one", "x " * 6, "x " * 5, "ñ\tñ\nñ ñ ñ ñ end", "x " * 6]
    rows = {r.doc_id: r for r in collapse_periodic_runs(docs(*enumerate(texts)).withColumnRenamed("note", "start")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        assert [tuple(run) for run in rows[i].runs] == slow_runs(words), text
        assert rows[i].text == slow_collapse(words)
        assert rows[i].start == "x"


def test_a_column_named_runs_is_replaced_and_an_empty_table_stays_empty(docs):
    rows = docs((1, "a b " * 4)).withColumnRenamed("note", "runs")
    assert [tuple(run) for run in collapse_periodic_runs(rows).first().runs] == [(0, 8, 2)]
    assert collapse_periodic_runs(rows.limit(0)).collect() == []


def test_a_very_long_text():
    unit = [str(i) for i in range(1000)]
    text = " ".join(["start", *unit * 700, "end"])
    assert find_runs(Words(pa.array([text]))).tolist() == [[0, 1, 700_000, 1000]]


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        find_runs(Words(pa.array(["a"])), min_times=2)
