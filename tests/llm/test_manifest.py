"""The manifest against one that is built in plain Python, whole levels at a time."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adfunnel.llm.manifest import check_against_manifest, row_digest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def slow_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def slow_siblings(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for level in levels[:-1]:
        run = i // 3 * 3
        out.append(("".join(level[run:i]), "".join(level[i + 1:run + 3])))
        i //= 3
    return out


def slow_manifest(rows: list[tuple]) -> list[tuple]:
    """(source, id, leaf, subroot, root, proof, folded root) of rows (source, id, recorded, current)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2:])):
        groups.setdefault(row[0], []).append(row)
    trees = {g: slow_levels([r[2] for r in leaves]) for g, leaves in groups.items()}
    top = slow_levels([levels[-1][0] for levels in trees.values()])
    out = []
    for k, (g, leaves) in enumerate(groups.items()):
        for i, (_, key, leaf, current) in enumerate(leaves):
            steps = slow_siblings(trees[g], i) + slow_siblings(top, k)
            for before, after in steps:
                current = h(before + current + after)
            out.append((g, key, leaf, trees[g][-1][0], top[-1][0], h("".join(a + b for a, b in steps)), current))
    return out


@pytest.fixture
def check(spark):
    def run(rows, height=7):
        frame = spark.createDataFrame([(*row, "x") for row in rows], "source string, doc_id long, recorded string, current string, place string")
        return check_against_manifest(frame, height=height).collect()
    return run


def test_equals_a_manifest_in_plain_python(check):
    sizes = {"a": 1, "b": 9, "B": 28, None: 10, "é": 4, "": 3, "hot": 100}
    rows = [(g, i * 7 % 101, h(f"{g}{i}"), h(f"{g}{i}" + "!" * (i % 2))) for g, n in sizes.items() for i in range(n)]
    found = check(rows, height=2)
    assert sorted(map(repr, (tuple(r[:6]) + (r.folded_root,) for r in found))) == sorted(map(repr, slow_manifest(rows)))
    assert all(r.verified == (r.copied[0] == r.leaf) for r in found)


def test_a_version_shares_all_but_the_nodes_above_its_leaf(check):
    rows = [("s", i, h(str(i)), h("changed" if i == 11 else str(i))) for i in range(40)]
    version = next(r for r in check(rows) if r.doc_id == 11)
    old, new = slow_levels([r[2] for r in rows]), slow_levels([r[3] for r in rows])
    differ = [b for before, after in zip(old, new) for a, b in zip(before, after) if a != b]
    assert version.copied == differ
    assert not version.verified


def test_one_row_repeated_rows_and_an_empty_table(check):
    one = check([("s", 1, h("a"), h("a"))])[0]
    assert (one.leaf, one.subroot, one.root, one.proof_sha256, one.verified) == (h("a"), h("a"), h("a"), h(""), True)
    rows = [("s", 1, h("a"), h("a"))] * 3 + [("s", None, h("b"), None), (None, None, h("b"), h("b"))]
    assert len(check(rows)) == 5
    assert check([]) == []


def test_row_digests_tell_nulls_and_borders(spark):
    rows = spark.createDataFrame([(1, "ñ", None), (1, None, "ñ"), (1, "", "x")], "a long, b string, c string")
    assert [r[0] for r in rows.select(row_digest("a", "b", "c")).collect()] == [h("1:12:ñ-"), h("1:1-2:ñ"), h("1:10:1:x")]


def test_a_very_long_text(spark):
    text = "word " * 2_000_000
    assert spark.range(1).select(F.repeat(F.lit("word "), F.lit(2_000_000)).alias("t")).select(row_digest("t")).first()[0] == h(f"{len(text)}:{text}")
